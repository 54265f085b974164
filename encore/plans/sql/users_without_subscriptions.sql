-- Registered users without any subscription that has a target.
SELECT chat_id, first_name, nickname FROM bot_users u
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.chat_id = u.chat_id
                  AND (s.perf_name IS NOT NULL OR s.day_of_week IS NOT NULL))
