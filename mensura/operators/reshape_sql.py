"""Reference SQL for reshaping and loading, in DuckDB's dialect.

Each constant computes the same result as the operator of the same name over
the views `sheet_cells`, `file_manifest` and the warehouse snapshot tables;
the tests run both and compare. The chain of common table expressions
mirrors the stages of `mensura.operators.reshape`.
"""

MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_MISSING = ", ".join("''" if w == "" else "'" + w.replace("'", "''") + "'" for w in ("",) + MISSING_WORDS)
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_LABEL = "([0-9]{4})-?([0-9]{2})"
_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
_PREFIXES = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")
_IS_MONTH = " OR ".join(["strpos(lower(header), '-') > 0"] + [f"starts_with(lower(header), '{p}')" for p in _PREFIXES])


def _cells(source: str) -> str:
    return f"""
cells AS (
  SELECT DISTINCT ON (path, row_idx, col_idx) path, row_idx, col_idx, cell_type, text, number, date_value
  FROM {source} WHERE sheet_idx = 0
),
c2 AS (
  SELECT *, NOT (cell_type = 'string' AND (text IS NULL OR text IN ({_MISSING}))) AS present,
    CASE WHEN cell_type = 'date' THEN coalesce(strftime(date_value, '%Y-%m-%d %H:%M:%S'), text) ELSE text END AS shown
  FROM cells
),
hdr AS (
  SELECT path, col_idx, shown AS header_raw,
    replace(regexp_replace(shown, '^{_WS}+|{_WS}+$', '', 'g'), chr(10), ' ') AS header
  FROM c2 WHERE row_idx = 8
),
live AS (SELECT DISTINCT path, col_idx FROM c2 WHERE row_idx > 8 AND present),
roles AS (
  SELECT l.path, l.col_idx, h.header, h.header_raw,
    row_number() OVER (PARTITION BY l.path ORDER BY l.col_idx)::INT AS position
  FROM live l LEFT JOIN hdr h USING (path, col_idx)
),
roles2 AS (
  SELECT *, CASE WHEN position = 1 THEN 'entity' WHEN position = 2 THEN 'indicator'
                 WHEN header IS NOT NULL AND ({_IS_MONTH}) THEN 'month' ELSE 'ignored' END AS role
  FROM roles
),
labelled AS (
  SELECT *, CASE WHEN regexp_matches(replace(header, '/', '-'), '{_LABEL}')
    THEN regexp_extract(replace(header, '/', '-'), '{_LABEL}', 1) || '-'
         || regexp_extract(replace(header, '/', '-'), '{_LABEL}', 2) END AS label
  FROM roles2
),
dated AS (
  SELECT *, CASE WHEN label IS NOT NULL AND substr(label, 6, 2)::INT BETWEEN 1 AND 12
                 THEN make_date(substr(label, 1, 4)::INT, substr(label, 6, 2)::INT, 1) END AS month,
    CASE WHEN label IS NULL THEN 'no match'
         WHEN NOT (substr(label, 6, 2)::INT BETWEEN 1 AND 12) THEN 'invalid month' END AS reason
  FROM labelled
),
months AS (SELECT * FROM dated WHERE role = 'month'),
kept AS (
  SELECT c.path, c.row_idx,
    max(CASE WHEN r.role = 'entity' THEN c.text END) AS entity,
    max(CASE WHEN r.role = 'indicator' THEN c.text END) AS indicator,
    count(*) FILTER (WHERE r.role = 'month')::INT AS n_present_months
  FROM c2 c JOIN roles2 r USING (path, col_idx)
  WHERE c.row_idx > 8 AND c.present AND r.role <> 'ignored'
  GROUP BY c.path, c.row_idx
  HAVING count(*) FILTER (WHERE r.role = 'month') > 0
),
grid AS (
  SELECT k.path, k.row_idx, m.col_idx, k.entity, k.indicator, m.header, m.month
  FROM kept k JOIN months m USING (path)
),
unpivoted AS (
  SELECT g.*, c.cell_type,
    CASE WHEN c.cell_type IN ('float', 'percentage', 'currency')
         THEN CASE WHEN c.number = floor(c.number) AND abs(c.number) < 1e15
                   THEN (c.number::BIGINT)::VARCHAR ELSE c.number::VARCHAR END
         WHEN c.cell_type = 'date' THEN strftime(c.date_value, '%Y-%m-%d %H:%M:%S')
         ELSE c.text END AS raw,
    CASE WHEN c.cell_type IN ('float', 'percentage', 'currency') THEN c.number
         WHEN regexp_matches(c.text, '{_NUMBER}')
         THEN TRY_CAST(trim(c.text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
    END AS num
  FROM grid g LEFT JOIN (SELECT * FROM c2 WHERE present) c USING (path, row_idx, col_idx)
),
valued AS (
  SELECT *, CASE WHEN isinf(num) THEN NULL ELSE round_even(num * 1000, 0) / 1000 END AS value FROM unpivoted
)"""


def _normalized(source: str = "sheet_cells") -> str:
    return f"""
listing AS (
  SELECT path, arg_min(file_ord, file_ord) AS file_ord, arg_min(service, file_ord) AS service,
         arg_min(year, file_ord) AS year, count(*) AS listings
  FROM file_manifest GROUP BY path
),
listed_cells AS (SELECT * FROM {source} WHERE path IN (SELECT path FROM listing)),""" + _cells("listed_cells") + """,
long AS (
  SELECT l.file_ord, v.path, v.row_idx, v.col_idx, v.entity, v.indicator, l.service, v.month, v.value, v.raw
  FROM valued v JOIN listing l USING (path)
  WHERE v.month IS NOT NULL AND v.entity IS NOT NULL AND v.indicator IS NOT NULL
)"""


ALL = "WITH" + _cells("sheet_cells")
NORMALIZED = "WITH" + _normalized()

TAG_SOURCE = """
WITH listing AS (
  SELECT path, arg_min(file_ord, file_ord) AS file_ord, arg_min(service, file_ord) AS service,
         arg_min(year, file_ord) AS year FROM file_manifest GROUP BY path
), n AS (
  SELECT path, count(*) AS n_cells FROM (SELECT DISTINCT path, sheet_idx, row_idx, col_idx FROM sheet_cells) GROUP BY path
)
SELECT path, file_ord, service, year, n_cells FROM n JOIN listing USING (path)
"""

DROP_EMPTY_COLUMNS = ALL + """
SELECT l.path, l.col_idx, h.header_raw AS header, count(*) AS n_present
FROM live l LEFT JOIN hdr h USING (path, col_idx)
JOIN c2 c ON c.path = l.path AND c.col_idx = l.col_idx AND c.row_idx > 8 AND c.present
GROUP BY l.path, l.col_idx, h.header_raw
"""

CLEAN_HEADERS = ALL + "\nSELECT path, col_idx, header_raw, header FROM hdr"

SELECT_MONTH_COLUMNS = ALL + "\nSELECT path, col_idx, position, header, role FROM roles2"

DROP_EMPTY_ROWS = ALL + "\nSELECT path, row_idx, entity, indicator, n_present_months FROM kept"

UNPIVOT_MONTHS = ALL + "\nSELECT path, row_idx, col_idx, entity, indicator, header, cell_type, raw FROM unpivoted"

PARSE_NUMBER = ALL + f"""
SELECT path, row_idx, col_idx, cell_type, text,
  CASE WHEN cell_type IN ('float', 'percentage', 'currency') THEN number
       WHEN regexp_matches(text, '{_NUMBER}') THEN
         CASE WHEN isinf(TRY_CAST(trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
              THEN NULL ELSE TRY_CAST(trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END
  END AS value
FROM cells WHERE row_idx > 8
"""

ROUND_MEASURE = "WITH p AS (" + PARSE_NUMBER + """)
SELECT path, row_idx, col_idx, value, round_even(value * 1000, 0) / 1000 AS rounded FROM p
"""

NORMALIZE_MONTH_LABEL = ALL + "\nSELECT path, col_idx, header, label FROM months"

MONTH_START_DATE = ALL + """
SELECT path, col_idx, label, month, year(month)::INT AS year, month(month)::INT AS month_num, reason FROM months
"""

MONTH_HEADER_AUDIT = ALL + """
SELECT path, col_idx, header, 'selected_unparsed' AS issue, reason FROM dated
WHERE position > 2 AND role = 'month' AND month IS NULL
UNION ALL
SELECT path, col_idx, header, 'parsed_not_selected', NULL FROM dated
WHERE position > 2 AND role = 'ignored' AND month IS NOT NULL
"""

NORMALIZE_CELLS = NORMALIZED + """
SELECT file_ord, path, row_idx, col_idx, entity, indicator, service, month, value FROM long
"""

INGEST_REJECTS = NORMALIZED + """
SELECT path, NULL::INT AS row_idx, col_idx, header AS raw, 'month_unparsed' AS reason FROM months WHERE month IS NULL
UNION ALL
SELECT path, row_idx, NULL::INT, NULL, 'null_identifier' FROM kept WHERE entity IS NULL OR indicator IS NULL
UNION ALL
SELECT path, row_idx, col_idx, raw, 'missing_value' FROM long WHERE value IS NULL
"""

_MEMBERS = NORMALIZED + """,
firsts AS (
  SELECT 'entity' AS dimension, entity AS member, min((file_ord, col_idx, row_idx)) AS p FROM long GROUP BY entity
  UNION ALL
  SELECT 'indicator', indicator, min((file_ord, col_idx, row_idx)) FROM long GROUP BY indicator
  UNION ALL
  SELECT 'service', service, min((file_ord, col_idx, row_idx)) FROM long WHERE service IS NOT NULL GROUP BY service
),
members AS (
  SELECT dimension, member, p[1] AS first_file_ord, p[2] AS first_col_idx, p[3] AS first_row_idx,
    row_number() OVER (PARTITION BY dimension ORDER BY p) AS seen_order
  FROM firsts
),
monthdim AS (
  SELECT row_number() OVER (ORDER BY p) AS month_id, month, year(month)::INT AS year, month(month)::INT AS month_num
  FROM (SELECT month, min((file_ord, col_idx, row_idx)) AS p FROM long GROUP BY month)
)"""

DISTINCT_MEMBERS = _MEMBERS + """
SELECT dimension, member, first_file_ord, first_col_idx, first_row_idx, seen_order FROM members
"""

MONTH_DIMENSION = _MEMBERS + "\nSELECT month_id, month, year, month_num FROM monthdim"

BUILD_DIMENSIONS = _MEMBERS + """
SELECT dimension, seen_order AS member_id, member FROM members
UNION ALL
SELECT 'month', month_id, strftime(month, '%Y-%m-%d') FROM monthdim
"""

_LOOKUP = NORMALIZED + """,
keyed AS (
  SELECT l.path, l.row_idx, l.col_idx,
    (SELECT min(entity_id) FROM wh_entity e WHERE e.entity = l.entity) AS entity_id,
    (SELECT min(indicator_id) FROM wh_indicator i WHERE i.indicator = l.indicator) AS indicator_id,
    (SELECT min(service_id) FROM wh_service s WHERE s.service = l.service) AS service_id,
    (SELECT min(month_id) FROM wh_month m WHERE m.month = l.month) AS month_id,
    l.value
  FROM long l
)"""

LOOKUP_KEYS = _LOOKUP + "\nSELECT * FROM keyed"

BUILD_FACT = _LOOKUP + """
SELECT * FROM keyed
WHERE entity_id IS NOT NULL AND indicator_id IS NOT NULL AND service_id IS NOT NULL
  AND month_id IS NOT NULL AND value IS NOT NULL
"""

ROW_COUNT = NORMALIZED + """
SELECT count(*) AS n_rows, count(DISTINCT path) AS n_paths, count(value) AS n_with_value FROM long
"""

HEAD_ROWS = NORMALIZED + """
SELECT row_number() OVER (ORDER BY file_ord, col_idx, row_idx)::INT AS rank,
  file_ord, path, row_idx, col_idx, entity, indicator, service, month, value
FROM long ORDER BY file_ord, col_idx, row_idx LIMIT 5
"""

DUPLICATE_FACTS = NORMALIZED + """
SELECT entity, indicator, service, month, count(*) AS n_rows, count(DISTINCT path) AS n_paths,
  count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM long WHERE value IS NOT NULL
GROUP BY entity, indicator, service, month HAVING count(*) > 1
"""

COVERAGE_MATRIX = NORMALIZED + """
SELECT entity, indicator, service, year(month)::INT AS year, count(DISTINCT month)::INT AS n_months,
  count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month
FROM long WHERE value IS NOT NULL
GROUP BY entity, indicator, service, year(month)
"""

LOAD_RECONCILIATION = NORMALIZED + """,
rej AS (
  SELECT path, 'month_unparsed' AS reason FROM months WHERE month IS NULL
  UNION ALL SELECT path, 'null_identifier' FROM kept WHERE entity IS NULL OR indicator IS NULL
  UNION ALL SELECT path, 'missing_value' FROM long WHERE value IS NULL
),
tagged AS (SELECT DISTINCT path FROM sheet_cells WHERE path IN (SELECT path FROM listing))
SELECT t.path,
  (SELECT count(*) FROM long l WHERE l.path = t.path) AS n_long,
  (SELECT count(value) FROM long l WHERE l.path = t.path) AS n_facts,
  (SELECT count(*) FROM rej r WHERE r.path = t.path AND r.reason = 'missing_value') AS n_missing_value,
  (SELECT count(*) FROM rej r WHERE r.path = t.path AND r.reason = 'month_unparsed') AS n_month_unparsed,
  (SELECT count(*) FROM rej r WHERE r.path = t.path AND r.reason = 'null_identifier') AS n_null_identifier
FROM tagged t
"""

_NAMES = "|".join(_PREFIXES)
RECOVER_READINGS = NORMALIZED + f""",
named AS (
  SELECT path, col_idx, coalesce(month,
    CASE WHEN regexp_full_match(lower(header), '({_NAMES})[/ -]([0-9]{{4}}|[0-9]{{2}})')
    THEN make_date(right(header, 2)::INT + CASE WHEN length(header) = 8 THEN 100 * substr(header, 5, 2)::INT ELSE 2000 END,
                   list_position(string_split('{_NAMES}', '|'), lower(left(header, 3)))::INT, 1) END) AS month
  FROM dated WHERE position > 2
),
texts AS (
  SELECT c.path, c.row_idx, max(c.text) FILTER (WHERE position = 1) AS entity, max(c.text) FILTER (WHERE position = 2) AS indicator
  FROM c2 c JOIN roles2 USING (path, col_idx) WHERE c.row_idx > 8 AND present GROUP BY ALL
),
numbers AS (
  SELECT path, row_idx, col_idx, month, CASE WHEN cell_type = 'percentage' THEN number * 100
    WHEN cell_type IN ('float', 'currency') THEN number
    WHEN regexp_matches(replace(regexp_replace(text, '%$', ''), ',', '.'), '{_NUMBER}')
    THEN TRY_CAST(trim(replace(regexp_replace(text, '%$', ''), ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
    END AS num
  FROM c2 JOIN named USING (path, col_idx) WHERE row_idx > 8 AND present AND month IS NOT NULL
)
SELECT l.file_ord, n.path, n.row_idx, n.col_idx, t.entity, t.indicator, l.service, n.month,
  round_even(n.num * 1000, 0) / 1000 AS value, g.value AS loaded_value
FROM numbers n JOIN texts t USING (path, row_idx) JOIN listing l USING (path) LEFT JOIN long g USING (path, row_idx, col_idx)
WHERE n.num IS NOT NULL AND NOT isinf(n.num) AND t.entity IS NOT NULL AND t.indicator IS NOT NULL
"""
