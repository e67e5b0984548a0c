"""Reference SQL for the comparisons, in DuckDB's dialect.

Each constant computes the same result as the operator of the same name, by
self-joins where the operator uses windows; the tests run both and compare.
"""

from mensura.operators.report_sql import FLAGSHIP, STAR_JOIN
from mensura.operators.reshape_sql import NORMALIZED

_MONTHLY = f"""
monthly AS (
  SELECT entity, indicator, service, month, avg(DISTINCT value) AS value
  FROM ({STAR_JOIN})
  WHERE entity IS NOT NULL AND indicator IS NOT NULL AND service IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
)"""

SEASONAL_ADJUSTMENT = f"""
WITH {_MONTHLY},
trended AS (
  SELECT a.entity, a.indicator, a.service, a.month, a.value,
    CASE WHEN count(*) = 13 THEN
      sum(b.value / CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 24 ELSE 12 END) END AS trend
  FROM monthly a JOIN monthly b
    ON a.entity = b.entity AND a.indicator = b.indicator AND a.service = b.service
    AND abs(date_diff('month', a.month, b.month)) <= 6
  GROUP BY ALL
),
means AS (
  SELECT entity, indicator, service, month(month) AS m, avg(value - trend) AS mean
  FROM trended WHERE trend IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT entity, indicator, service, avg(mean) AS level FROM means GROUP BY ALL HAVING count(*) = 12
)
SELECT t.entity, t.indicator, t.service, t.month, t.value, round(t.trend, 6),
  round(mean - level, 6), round(t.value - (mean - level), 6)
FROM trended t
JOIN levels l USING (entity, indicator, service)
JOIN means s ON s.entity = t.entity AND s.indicator = t.indicator AND s.service = t.service AND s.m = month(t.month)
"""

MARKET_RATE_CHANGE = f"""
WITH {_MONTHLY},
counted AS (
  SELECT r.entity, r.service, r.month, r.value AS rate, v.value / sum(v.value) OVER (PARTITION BY r.service, r.month) AS share
  FROM monthly r JOIN monthly v USING (entity, service, month)
  WHERE r.indicator = '{FLAGSHIP}' AND v.indicator = 'Volume de Reclamações Recebidas' AND v.value > 0
),
market AS (
  SELECT service, month, count(*) AS n_entities, sum(share * rate) AS market_rate FROM counted GROUP BY ALL
),
steps AS (
  SELECT *, market_rate - lag(market_rate) OVER w AS change, lag(month) OVER w AS earlier
  FROM market WINDOW w AS (PARTITION BY service ORDER BY month)
),
within AS (
  SELECT s.service, s.month, sum((a.share + b.share) / 2 * (a.rate - b.rate)) AS effect
  FROM steps s
  JOIN counted a ON a.service = s.service AND a.month = s.month
  JOIN counted b ON b.service = s.service AND b.month = s.earlier AND b.entity = a.entity
  GROUP BY ALL
)
SELECT service, month, n_entities, round(market_rate, 6), round(change, 6),
  CASE WHEN change IS NOT NULL THEN round(coalesce(effect, 0), 6) END, round(change - coalesce(effect, 0), 6)
FROM steps LEFT JOIN within USING (service, month)
"""

REGIONAL_GAPS = NORMALIZED + f""",
readings AS (
  SELECT entity, service, month, value,
    nullif(regexp_extract(split_part(path, '/', -1), '_([A-Z][A-Z])_', 1), '') AS state
  FROM long WHERE indicator = '{FLAGSHIP}' AND value IS NOT NULL
),
by_month AS (
  SELECT entity, service, state, month, avg(DISTINCT value) AS value FROM readings WHERE state IS NOT NULL GROUP BY ALL
),
rates AS (
  SELECT entity, service, year(month)::INT AS year, state, count(*)::INT AS n_months, avg(value) AS rate
  FROM by_month GROUP BY ALL
)
SELECT a.entity, a.service, a.year, a.state, a.n_months, round(a.rate, 6), round(avg(b.rate), 6), round(a.rate - avg(b.rate), 6)
FROM rates a JOIN rates b ON a.entity = b.entity AND a.service = b.service AND a.year = b.year AND a.state <> b.state
GROUP BY a.entity, a.service, a.year, a.state, a.n_months, a.rate
"""
