-- Tickets sold per venue and exact title, from count drops between snapshots.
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
  SELECT venue_id, seq, date, time, name, scene, any_value(n) AS n
  FROM r WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
  GROUP BY venue_id, seq, date, time, name, scene HAVING count(*) = 1),
drops AS (
  SELECT nw.venue_id, nw.name, nw.date, nw.time, nw.scene, od.n - nw.n AS sold
  FROM u nw JOIN u od ON od.venue_id = nw.venue_id AND od.seq + 1 = nw.seq AND od.date = nw.date
   AND od.time = nw.time AND od.name = nw.name AND od.scene IS NOT DISTINCT FROM nw.scene
  WHERE nw.n < od.n)
SELECT venue_id, name, CAST(sum(sold) AS BIGINT) AS tickets_sold,
       count(DISTINCT (date, time, scene)) AS shows
FROM drops GROUP BY venue_id, name
