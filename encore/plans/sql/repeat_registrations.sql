-- Chats with two or more distinct registration requests.
WITH q AS (SELECT DISTINCT * FROM registration_requests),
v AS (SELECT *, CASE WHEN regexp_full_match(birthday_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND CAST(substr(birthday_text, 1, 4) AS INTEGER) BETWEEN 1 AND 2026
            THEN TRY_CAST(birthday_text AS DATE) END AS bd FROM q)
SELECT chat_id, count(*) AS attempts, count(bd) AS valid,
       chat_id IN (SELECT chat_id FROM bot_users) AS already_user,
       min(sent_at) AS first_at, max(sent_at) AS last_at
FROM v GROUP BY chat_id HAVING count(*) >= 2
