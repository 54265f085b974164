-- Subscriptions of chats whose newest refusal no delivery followed.
WITH refusals AS (
  SELECT chat_id, max(logged_at) AS refused_at FROM delivery_log
  WHERE status = 'failed' AND (error LIKE 'Forbidden%' OR error = 'Bad Request: chat not found')
  GROUP BY chat_id)
SELECT s.chat_id, s.perf_name, s.day_of_week, r.refused_at
FROM subscriptions s JOIN refusals r ON r.chat_id = s.chat_id
WHERE NOT EXISTS (SELECT 1 FROM delivery_log l
                  WHERE l.chat_id = r.chat_id AND l.status = 'sent' AND l.logged_at >= r.refused_at)
