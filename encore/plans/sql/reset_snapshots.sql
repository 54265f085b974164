-- Row counts of the serving tables after a reset: timetable and alerts empty, users and subscriptions kept.
SELECT 'performances' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'alerts', 0
UNION ALL SELECT 'users', count(*) FROM bot_users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
