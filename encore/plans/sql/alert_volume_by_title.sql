-- Alerts per exact title and kind over every consecutive pair of snapshots.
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
pairs AS (
  SELECT nw.venue_id, nw.name, nw.n AS a, od.n AS b
  FROM r nw LEFT JOIN r od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
   AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq >= 2),
al AS (
  SELECT venue_id, name, 'available' AS kind FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
  UNION ALL SELECT venue_id, name, 'low' FROM pairs WHERE b > 10 AND a <= 10)
SELECT name, kind, count(*) AS alerts, count(DISTINCT venue_id) AS venues FROM al GROUP BY name, kind
