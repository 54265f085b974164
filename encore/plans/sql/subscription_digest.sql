-- The 'my subscriptions' text of every registered user.
WITH e AS (
  SELECT chat_id, 'title' AS kind, perf_name AS value FROM subscriptions WHERE perf_name IS NOT NULL
  UNION ALL
  SELECT chat_id, 'weekday', day_of_week FROM subscriptions WHERE day_of_week IS NOT NULL),
l AS (SELECT chat_id, kind, row_number() OVER (PARTITION BY chat_id, kind ORDER BY value) AS p, value FROM e),
t AS (SELECT chat_id, kind, string_agg(CAST(p AS VARCHAR) || ') ' || value || chr(10), '' ORDER BY p) AS txt
      FROM l GROUP BY chat_id, kind)
SELECT u.chat_id,
       '*Спектакли:*' || chr(10) || coalesce(ti.txt, '') || chr(10) || '*Дни недели:*' || chr(10) || coalesce(wd.txt, '') AS digest
FROM bot_users u
LEFT JOIN t ti ON ti.chat_id = u.chat_id AND ti.kind = 'title'
LEFT JOIN t wd ON wd.chat_id = u.chat_id AND wd.kind = 'weekday'
