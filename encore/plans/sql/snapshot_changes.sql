-- Consecutive snapshots compared on (date, time, name, scene), unique keys only.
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
  SELECT venue_id, seq, date, time, name, scene, any_value(n) AS n, any_value(price) AS price
  FROM r WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
  GROUP BY venue_id, seq, date, time, name, scene HAVING count(*) = 1),
nw AS (SELECT * FROM u WHERE seq >= 2),
od AS (SELECT u.* FROM u JOIN (SELECT venue_id, max(seq) AS m FROM acc GROUP BY venue_id) v
       ON v.venue_id = u.venue_id WHERE u.seq < v.m),
j AS (
  SELECT coalesce(nw.venue_id, od.venue_id) AS venue_id, coalesce(nw.seq, od.seq + 1) AS snapshot_seq,
         coalesce(nw.date, od.date) AS date, coalesce(nw.time, od.time) AS time,
         coalesce(nw.name, od.name) AS name, CASE WHEN nw.venue_id IS NOT NULL THEN nw.scene ELSE od.scene END AS scene,
         nw.venue_id IS NOT NULL AS in_new, od.venue_id IS NOT NULL AS in_old,
         od.n AS tickets_before, nw.n AS tickets_after, od.price AS price_before, nw.price AS price_after
  FROM nw FULL OUTER JOIN od
    ON od.venue_id = nw.venue_id AND od.seq + 1 = nw.seq AND od.date = nw.date AND od.time = nw.time
   AND od.name = nw.name AND od.scene IS NOT DISTINCT FROM nw.scene)
SELECT venue_id, snapshot_seq, date, time, name, scene, 'added' AS change, tickets_before, tickets_after, price_before, price_after FROM j WHERE in_new AND NOT in_old
UNION ALL SELECT venue_id, snapshot_seq, date, time, name, scene, 'removed', tickets_before, tickets_after, price_before, price_after FROM j WHERE in_old AND NOT in_new
UNION ALL SELECT venue_id, snapshot_seq, date, time, name, scene, 'tickets_changed', tickets_before, tickets_after, price_before, price_after FROM j WHERE in_old AND in_new AND tickets_before IS DISTINCT FROM tickets_after
UNION ALL SELECT venue_id, snapshot_seq, date, time, name, scene, 'price_changed', tickets_before, tickets_after, price_before, price_after FROM j WHERE in_old AND in_new AND price_before IS DISTINCT FROM price_after
