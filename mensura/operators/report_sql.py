"""Reference SQL for the report queries, in DuckDB's dialect.

Each constant computes the same result as the report operator of the same
name, as a plain SQL query over the warehouse tables registered as views
(`wh_fact`, `wh_entity`, `wh_indicator`, `wh_service`, `wh_month`). The tests
run both and compare. Four-place rounding goes through 15 significant digits
(`printf('%.14e')`) and exact means use integer arithmetic on values scaled by
10^4, rounded half away from zero.
"""

FLAGSHIP = "Taxa de Respondidas em 5 dias Úteis"

STAR_JOIN = """
SELECT f.entity_id, e.entity, i.indicator, s.service, m.month, f.value
FROM wh_fact f
JOIN wh_entity e ON e.entity_id = f.entity_id
JOIN wh_indicator i ON i.indicator_id = f.indicator_id
JOIN wh_service s ON s.service_id = f.service_id
JOIN wh_month m ON m.month_id = f.month_id
"""


def _lagged(indicator_filter: str, partition: str) -> str:
    return f"""
base AS (
    SELECT i.indicator, e.entity, s.service, m.month, f.value, f.value / 100.0 AS x
    FROM wh_fact f
    JOIN wh_entity e ON e.entity_id = f.entity_id
    JOIN wh_indicator i ON i.indicator_id = f.indicator_id
    JOIN wh_service s ON s.service_id = f.service_id
    JOIN wh_month m ON m.month_id = f.month_id
    WHERE e.entity IS NOT NULL {indicator_filter}
),
lagged AS (
    SELECT *, lag(x) OVER (PARTITION BY {partition} ORDER BY month NULLS LAST, service NULLS LAST, value NULLS LAST) AS previous
    FROM base
),
changes AS (
    SELECT indicator, entity, service, month,
           CASE WHEN previous <> 0 AND x IS NOT NULL
                THEN round(printf('%.14e', (x - previous) / previous)::DECIMAL(38,20), 4)::DECIMAL(18,4)
           END AS change
    FROM lagged WHERE previous IS NOT NULL
)"""


def _rounded_mean(scaled_sum: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN (sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {n}) // (2 * {n})))"
        f"::DECIMAL(38,0)::DECIMAL(18,4) / 10000 END"
    )


FLAGSHIP_FILTER = f"AND i.indicator = '{FLAGSHIP}'"

LAG_PREVIOUS = "WITH" + _lagged(FLAGSHIP_FILTER, "entity") + """
SELECT entity, service, month, x, previous FROM lagged
"""

RELATIVE_CHANGE = "WITH" + _lagged(FLAGSHIP_FILTER, "entity") + """
SELECT entity, service, month, change FROM changes
"""


def _summary_cte(keys: str) -> str:
    s = "sum((change * 10000)::BIGINT)"
    n = "count(change)"
    return f"""
summary AS (
    SELECT {keys},
           ({_rounded_mean(s + ' * 100', n)})::DECIMAL(18,4) AS change_pct,
           ({_rounded_mean(s, n)})::DECIMAL(18,4) AS mean_change,
           count(*) AS n_rows, count(change) AS n_changes
    FROM changes GROUP BY {keys}
)"""


MONTHLY_MEAN = "WITH" + _lagged(FLAGSHIP_FILTER, "entity") + "," + _summary_cte("month") + """
SELECT month, mean_change, n_rows, n_changes FROM summary
"""

MONTHLY_SUMMARY = "WITH" + _lagged(FLAGSHIP_FILTER, "entity") + "," + _summary_cte("month") + """
SELECT month, change_pct, mean_change FROM summary
"""


def _long_report(indicator_filter: str, partition: str, keys: str) -> str:
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM s.{k}" for k in keys.split(", "))
    sel = ", ".join(f"c.{k}" for k in keys.split(", "))
    u = "sum(((c.change - s.mean_change) * 10000)::BIGINT)"
    n = "count(c.change - s.mean_change)"
    return "WITH" + _lagged(indicator_filter, partition) + "," + _summary_cte(keys) + f"""
SELECT {sel}, s.change_pct, s.mean_change, c.entity,
       ({_rounded_mean(u, n)})::DECIMAL(18,4) AS deviation
FROM changes c JOIN summary s ON {on}
GROUP BY {sel}, s.change_pct, s.mean_change, c.entity
"""


CHANGE_REPORT_LONG = _long_report(FLAGSHIP_FILTER, "entity", "month")

CHANGE_REPORT_PER_SERVICE = _long_report(FLAGSHIP_FILTER, "entity, service", "month")

CHANGE_REPORT_ALL_INDICATORS = _long_report("", "indicator, entity", "indicator, month")

ENTITIES_WITH_FACTS = """
SELECT e.entity, count(*) AS n_facts, min(e.entity_id) AS min_entity_id
FROM wh_fact f JOIN wh_entity e ON e.entity_id = f.entity_id
WHERE e.entity IS NOT NULL
GROUP BY e.entity
"""

TOP_MOVERS = "WITH report AS (" + CHANGE_REPORT_LONG + """),
ranked AS (
    SELECT month, entity, deviation, mean_change,
           row_number() OVER (PARTITION BY month ORDER BY abs(deviation) DESC, encode(entity)) AS rank
    FROM report WHERE deviation IS NOT NULL
)
SELECT month, rank::INTEGER AS rank, entity, deviation, mean_change FROM ranked WHERE rank <= 5
"""

CHANGE_REPORT_DEFAULT_COLUMNS = ("month", "change_pct", "mean_change")

SERVICE_LEAGUE_TABLE = f"""
WITH scores AS (
  SELECT s.service, m.month, e.entity, round_even(avg(DISTINCT f.value) * 1000, 0) / 1000 AS score
  FROM wh_fact f
  JOIN wh_entity e USING (entity_id)
  JOIN wh_indicator i USING (indicator_id)
  JOIN wh_service s USING (service_id)
  JOIN wh_month m USING (month_id)
  WHERE i.indicator = '{FLAGSHIP}'
    AND e.entity IS NOT NULL AND s.service IS NOT NULL AND m.month IS NOT NULL AND f.value IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY service, month ORDER BY score DESC) AS rank,
    count(*) OVER (PARTITION BY service, month) AS n_ranked
  FROM scores
)
SELECT service, month, entity, score, rank, n_ranked,
  lag(rank) OVER (PARTITION BY service, entity ORDER BY month) - rank AS places_gained
FROM ranked
"""
