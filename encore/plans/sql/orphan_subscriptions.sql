-- Subscriptions whose chat is not a registered user.
SELECT chat_id, perf_name, day_of_week FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM bot_users u WHERE u.chat_id = s.chat_id)
