-- Each venue's newest accepted snapshot fetched at or before 2026-11-15.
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
pick AS (SELECT venue_id, max(seq) AS seq FROM acc WHERE fetched_at <= TIMESTAMP '2026-11-15 00:00:00' GROUP BY venue_id)
SELECT r.venue_id, r.seq AS snapshot_seq, r.run_id, r.date, r.day_of_week, r.type, r.name, r.age, r.time, r.scene,
       r.tickets, r.price, r.n AS tickets_num, r.min_p AS min_price, r.max_p AS max_price
FROM r JOIN pick p ON p.venue_id = r.venue_id AND p.seq = r.seq
