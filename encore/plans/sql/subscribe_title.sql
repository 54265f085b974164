-- Outcome of every title subscription, picked by position in the current catalog.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq,
         count(*) OVER (PARTITION BY f.venue_id) AS newest
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
t AS (SELECT min(d.name) AS title FROM d JOIN acc a ON a.run_id = d.run_id
      WHERE a.seq = a.newest AND d.name IS NOT NULL GROUP BY lower(d.name)),
cat AS (SELECT row_number() OVER (ORDER BY title) AS position, title FROM t),
q AS (SELECT DISTINCT * FROM subscription_requests WHERE command = 'subscribe_perf'),
p AS (SELECT q.request_seq, q.chat_id, q.chat_id IN (SELECT chat_id FROM bot_users) AS reg, cat.title
      FROM q LEFT JOIN cat ON cat.position = CASE WHEN regexp_full_match(trim(q.choice), '[0-9]+') AND length(ltrim(trim(q.choice), '0')) <= 10 THEN TRY_CAST(trim(q.choice) AS BIGINT) END),
s AS (
  SELECT p.*,
         CASE WHEN NOT reg THEN 'unregistered'
              WHEN title IS NULL THEN 'invalid'
              WHEN EXISTS (SELECT 1 FROM subscriptions x WHERE x.chat_id = p.chat_id AND lower(x.perf_name) = lower(p.title))
                OR EXISTS (SELECT 1 FROM p w WHERE w.chat_id = p.chat_id AND w.reg AND lower(w.title) = lower(p.title)
                                              AND w.request_seq < p.request_seq) THEN 'duplicate'
              ELSE 'added' END AS status
  FROM p)
SELECT request_seq, chat_id, status, CASE WHEN status IN ('added', 'duplicate') THEN title END AS target FROM s
