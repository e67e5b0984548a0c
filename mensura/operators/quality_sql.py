"""Reference SQL for warehouse audits and summaries, in DuckDB's dialect.

Each constant computes the same result as the operator of the same name over
the warehouse tables registered as views; the tests run both and compare.
"""

from mensura.operators.report_sql import STAR_JOIN

YEARLY_SUMMARY = f"""
WITH s AS ({STAR_JOIN})
SELECT entity, indicator, service, year(month)::INT AS year, count(*) AS n_rows,
  count(DISTINCT month)::INT AS n_months, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM s WHERE value IS NOT NULL AND entity IS NOT NULL
GROUP BY entity, indicator, service, year(month)
"""

MONTHLY_INDICATOR_STATS = f"""
WITH s AS ({STAR_JOIN})
SELECT indicator, service, month, count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value
FROM s WHERE value IS NOT NULL
GROUP BY indicator, service, month
"""

CHECK_FOREIGN_KEYS = """
SELECT 'entity_id' AS column_name, entity_id AS id, count(*) AS n_rows FROM wh_fact
WHERE entity_id NOT IN (SELECT entity_id FROM wh_entity) GROUP BY entity_id
UNION ALL
SELECT 'indicator_id', indicator_id, count(*) FROM wh_fact
WHERE indicator_id NOT IN (SELECT indicator_id FROM wh_indicator) GROUP BY indicator_id
UNION ALL
SELECT 'service_id', service_id, count(*) FROM wh_fact
WHERE service_id NOT IN (SELECT service_id FROM wh_service) GROUP BY service_id
UNION ALL
SELECT 'month_id', month_id, count(*) FROM wh_fact
WHERE month_id NOT IN (SELECT month_id FROM wh_month) GROUP BY month_id
"""

_KEPT = ", ".join(f"""
{d} AS (
  SELECT {d}_id AS id, coalesce(min({d}_id) OVER (PARTITION BY {d}), {d}_id) AS kept, {d} AS name FROM wh_{d} WHERE {d} IS NOT NULL
  UNION ALL SELECT {d}_id, {d}_id, NULL FROM wh_{d} WHERE {d} IS NULL
)""" for d in ("entity", "indicator", "service", "month"))

REPAIR_WAREHOUSE = f"""
WITH {_KEPT}
SELECT coalesce(e.kept, entity_id), coalesce(i.kept, indicator_id), coalesce(s.kept, service_id), coalesce(m.kept, month_id), value,
  CASE WHEN e.id IS NULL OR i.id IS NULL OR s.id IS NULL OR m.id IS NULL THEN 'unknown_member'
       WHEN length(e.name) > 100 OR length(s.name) > 10 THEN 'too_long'
       WHEN value IS NULL THEN 'missing_value' END
FROM wh_fact
LEFT JOIN entity e ON e.id = entity_id LEFT JOIN indicator i ON i.id = indicator_id
LEFT JOIN service s ON s.id = service_id LEFT JOIN month m ON m.id = month_id
"""
