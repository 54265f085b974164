-- Messages never sent, with tries left and no error that a retry cannot mend.
WITH d AS (SELECT DISTINCT * FROM delivery_log),
m AS (SELECT DISTINCT message_id, run_id, chat_id FROM d)
SELECT m.*,
       (SELECT count(*) FROM d WHERE d.message_id = m.message_id AND d.run_id = m.run_id AND d.chat_id = m.chat_id
         AND status = 'failed') AS tries,
       (SELECT min(logged_at) FROM d WHERE d.message_id = m.message_id AND d.run_id = m.run_id
         AND d.chat_id = m.chat_id) AS first_logged,
       (SELECT max(logged_at) FROM d WHERE d.message_id = m.message_id AND d.run_id = m.run_id AND d.chat_id = m.chat_id
         AND status = 'failed') AS last_try
FROM m
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.message_id = m.message_id AND d.run_id = m.run_id AND d.chat_id = m.chat_id
                   AND (status = 'sent' OR (status = 'failed' AND (error LIKE 'Forbidden%' OR error LIKE 'Bad Request%'))))
  AND (SELECT count(*) FROM d WHERE d.message_id = m.message_id AND d.run_id = m.run_id AND d.chat_id = m.chat_id
         AND status = 'failed') < 4
