"""Reference SQL for the feed queries, in DuckDB's dialect, over the view `indicator_feed`.

Each constant computes the same result as the feed operator of the same name;
the tests run both and compare.
"""

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
LABEL = "([0-9]{4})-?([0-9]{2})"

TYPED = f"""
msgs AS (SELECT DISTINCT ON (msg_id) * FROM indicator_feed ORDER BY msg_id),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(replace(month_label, '/', '-'), '{LABEL}')
         THEN regexp_extract(replace(month_label, '/', '-'), '{LABEL}', 1) || '-'
              || regexp_extract(replace(month_label, '/', '-'), '{LABEL}', 2) END AS label,
    CASE WHEN regexp_matches(value_text, '{NUMBER}')
         THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS num
  FROM msgs
),
typed2 AS (
  SELECT *,
    CASE WHEN label IS NOT NULL AND substr(label, 6, 2)::INT BETWEEN 1 AND 12
         THEN make_date(substr(label, 1, 4)::INT, substr(label, 6, 2)::INT, 1) END AS month,
    CASE WHEN isinf(num) THEN NULL ELSE round_even(num * 1000, 0) / 1000 END AS value
  FROM typed
),
parsed AS (
  SELECT msg_id, received_at, origin, entity, indicator, service, month, value FROM typed2
  WHERE entity IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL
)"""

FEED_PARSE = "WITH" + TYPED + "\nSELECT * FROM parsed"

FEED_REJECTS = "WITH" + TYPED + """
SELECT msg_id,
  CASE WHEN entity IS NULL THEN 'null_entity' WHEN label IS NULL THEN 'no_month'
       WHEN month IS NULL THEN 'invalid_month' ELSE 'missing_value' END AS reason,
  month_label AS raw_month, value_text AS raw_value
FROM typed2 WHERE entity IS NULL OR month IS NULL OR value IS NULL
"""

FEED_LATEST_VALUES = "WITH" + TYPED + """
SELECT entity, indicator, service, month,
  arg_max(value, (received_at, msg_id)) AS value, max(received_at) AS received_at,
  arg_max(msg_id, (received_at, msg_id)) AS msg_id, count(*) AS n_versions
FROM parsed GROUP BY entity, indicator, service, month
"""

FEED_AS_OF = "WITH" + TYPED + """
SELECT entity, indicator, service, month,
  arg_max(value, (received_at, msg_id)) AS value, arg_max(msg_id, (received_at, msg_id)) AS msg_id
FROM parsed WHERE received_at <= TIMESTAMP '2022-01-01 00:00:00'
GROUP BY entity, indicator, service, month
"""

FEED_LATE_ARRIVALS = "WITH" + TYPED + """,
late AS (
  SELECT *, floor(epoch(received_at - (month + INTERVAL 1 MONTH)::TIMESTAMP) / 86400)::INT AS lateness_days
  FROM parsed
)
SELECT msg_id, entity, indicator, service, month, received_at, lateness_days FROM late WHERE lateness_days > 90
"""

FEED_REVISION_HISTORY = "WITH" + TYPED + """,
v AS (
  SELECT *, count(*) OVER (PARTITION BY entity, indicator, service, month) AS n,
    row_number() OVER (PARTITION BY entity, indicator, service, month ORDER BY received_at, msg_id) AS version,
    lag(value) OVER (PARTITION BY entity, indicator, service, month ORDER BY received_at, msg_id) AS previous_value
  FROM parsed
)
SELECT msg_id, entity, indicator, service, month, version::INT AS version, value, previous_value,
       version = n AS is_latest
FROM v WHERE n > 1
"""
