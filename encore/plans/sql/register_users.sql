-- Outcome of every distinct registration request, birthdays as of 2026-12-31.
WITH q AS (SELECT DISTINCT * FROM registration_requests),
v AS (SELECT request_seq, chat_id, CASE WHEN regexp_full_match(birthday_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND CAST(substr(birthday_text, 1, 4) AS INTEGER) BETWEEN 1 AND 2026
            THEN TRY_CAST(birthday_text AS DATE) END AS bd FROM q),
s AS (
  SELECT v.request_seq, v.chat_id, v.bd,
         CASE WHEN v.bd IS NULL THEN 'invalid'
              WHEN v.chat_id IN (SELECT chat_id FROM bot_users)
                OR EXISTS (SELECT 1 FROM v w WHERE w.chat_id = v.chat_id AND w.bd IS NOT NULL
                                              AND w.request_seq < v.request_seq) THEN 'duplicate'
              ELSE 'added' END AS status
  FROM v)
SELECT request_seq, chat_id, status, CASE WHEN status = 'added' THEN bd END AS birthday FROM s
