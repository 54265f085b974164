-- Unchanged stretches of each show's tickets and price text.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at AS fetched_at,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq,
         count(*) OVER (PARTITION BY f.venue_id) AS newest
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
r AS (
  SELECT a.seq, a.newest, d.*,
         TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n,
         TRY_CAST(NULLIF(regexp_extract(d.price, '[0-9]+'), '') AS INTEGER) AS min_p,
         TRY_CAST(CASE WHEN len(regexp_extract_all(d.price, '[0-9]+')) = 2
                       THEN regexp_extract_all(d.price, '[0-9]+')[2]
                       ELSE regexp_extract_all(d.price, '[0-9]+')[1] END AS INTEGER) AS max_p
  FROM d JOIN acc a ON a.run_id = d.run_id),
u AS (
  SELECT venue_id, seq, date, time, name, scene, any_value(tickets) AS tickets, any_value(price) AS price,
         any_value(n) AS n
  FROM r WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
  GROUP BY venue_id, seq, date, time, name, scene HAVING count(*) = 1),
f AS (
  SELECT *, CASE WHEN lag(seq) OVER w = seq - 1 AND lag(tickets) OVER w IS NOT DISTINCT FROM tickets
                      AND lag(price) OVER w IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS brk
  FROM u WINDOW w AS (PARTITION BY venue_id, date, time, name, scene ORDER BY seq)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY venue_id, date, time, name, scene ORDER BY seq) AS ver FROM f),
v AS (
  SELECT venue_id, date, time, name, scene, min(seq) AS from_seq, max(seq) AS to_seq,
         any_value(tickets) AS tickets, any_value(price) AS price, any_value(n) AS tickets_num
  FROM g GROUP BY venue_id, date, time, name, scene, ver)
SELECT v.venue_id, v.date, v.time, v.name, v.scene, v.from_seq, v.to_seq, v.tickets, v.price, v.tickets_num,
       a1.fetched_at AS valid_from, a2.fetched_at AS valid_to
FROM v JOIN acc a1 ON a1.venue_id = v.venue_id AND a1.seq = v.from_seq
LEFT JOIN acc a2 ON a2.venue_id = v.venue_id AND a2.seq = v.to_seq + 1
