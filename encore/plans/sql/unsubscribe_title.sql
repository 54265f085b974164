-- Outcome of every title removal, by position in the chat's stored title list.
WITH lists AS (
  SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY perf_name) AS position, perf_name AS value
  FROM subscriptions WHERE perf_name IS NOT NULL),
q AS (SELECT DISTINCT * FROM subscription_requests WHERE command = 'delete_perf'),
p AS (SELECT q.request_seq, q.chat_id, l.value
      FROM q LEFT JOIN lists l ON l.chat_id = q.chat_id AND l.position = CASE WHEN regexp_full_match(trim(q.choice), '[0-9]+') AND length(ltrim(trim(q.choice), '0')) <= 10 THEN TRY_CAST(trim(q.choice) AS BIGINT) END)
SELECT request_seq, chat_id,
       CASE WHEN value IS NULL THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM p w WHERE w.chat_id = p.chat_id AND lower(w.value) = lower(p.value)
                                            AND w.request_seq < p.request_seq) THEN 'absent'
            ELSE 'removed' END AS status,
       value AS target
FROM p
