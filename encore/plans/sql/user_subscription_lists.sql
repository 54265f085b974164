-- Each chat's title and weekday lists numbered by code point.
WITH e AS (
  SELECT chat_id, 'title' AS kind, perf_name AS value FROM subscriptions WHERE perf_name IS NOT NULL
  UNION ALL
  SELECT chat_id, 'weekday', day_of_week FROM subscriptions WHERE day_of_week IS NOT NULL)
SELECT chat_id, kind, CAST(row_number() OVER (PARTITION BY chat_id, kind ORDER BY value) AS INTEGER) AS position, value
FROM e
