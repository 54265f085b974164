-- Outcome of every weekday subscription, 1..7 picking Monday..Sunday.
WITH q AS (SELECT DISTINCT * FROM subscription_requests WHERE command = 'subscribe_day'),
days AS (SELECT * FROM (VALUES (1, 'понедельник'), (2, 'вторник'), (3, 'среда'), (4, 'четверг'),
                               (5, 'пятница'), (6, 'суббота'), (7, 'воскресенье')) t(position, day)),
p AS (SELECT q.request_seq, q.chat_id, q.chat_id IN (SELECT chat_id FROM bot_users) AS reg, days.day
      FROM q LEFT JOIN days ON days.position = CASE WHEN regexp_full_match(trim(q.choice), '[0-9]+') AND length(ltrim(trim(q.choice), '0')) <= 10 THEN TRY_CAST(trim(q.choice) AS BIGINT) END),
s AS (
  SELECT p.*,
         CASE WHEN NOT reg THEN 'unregistered'
              WHEN day IS NULL THEN 'invalid'
              WHEN EXISTS (SELECT 1 FROM subscriptions x WHERE x.chat_id = p.chat_id AND lower(x.day_of_week) = lower(p.day))
                OR EXISTS (SELECT 1 FROM p w WHERE w.chat_id = p.chat_id AND w.reg AND w.day = p.day
                                              AND w.request_seq < p.request_seq) THEN 'duplicate'
              ELSE 'added' END AS status
  FROM p)
SELECT request_seq, chat_id, status, CASE WHEN status IN ('added', 'duplicate') THEN day END AS target FROM s
