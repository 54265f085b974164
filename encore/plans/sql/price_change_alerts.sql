-- Pairs of consecutive snapshots whose (min, max) price differs.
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
  FROM d JOIN acc a ON a.run_id = d.run_id)
SELECT nw.venue_id, nw.seq AS snapshot_seq, nw.date, nw.time, nw.name,
       od.min_p AS min_before, od.max_p AS max_before, nw.min_p AS min_after, nw.max_p AS max_after
FROM r nw JOIN r od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
 AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
WHERE (od.min_p IS DISTINCT FROM nw.min_p OR od.max_p IS DISTINCT FROM nw.max_p)
  AND (od.min_p IS NOT NULL OR od.max_p IS NOT NULL) AND (nw.min_p IS NOT NULL OR nw.max_p IS NOT NULL)
