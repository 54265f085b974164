-- The low-stock rule over the whole history, once for each threshold.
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
k AS (
  SELECT r.venue_id, r.seq, a.fetched_at, r.date, r.time, r.name,
         bool_and(coalesce(r.n = 0, false) OR coalesce(r.tickets = 'Билетов нет', false)) AS sold_out,
         bool_or(coalesce(r.n > 0, false)) AS on_sale, max(r.n) AS max_n
  FROM r JOIN acc a ON a.run_id = r.run_id
  WHERE r.date IS NOT NULL AND r.time IS NOT NULL AND r.name IS NOT NULL
  GROUP BY r.venue_id, r.seq, a.fetched_at, r.date, r.time, r.name),
events AS (
  SELECT nw.venue_id, nw.seq AS snapshot_seq, nw.fetched_at, nw.date, nw.time, nw.name, od.max_n AS last_count
  FROM k nw JOIN k od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1 AND od.date = nw.date
   AND od.time = nw.time AND od.name = nw.name
  WHERE nw.sold_out AND NOT od.sold_out),
pairs AS (
  SELECT nw.venue_id, nw.seq, a.fetched_at, nw.date, nw.time, nw.name, od.n AS before, nw.n AS after
  FROM r nw JOIN r od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1 AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  JOIN acc a ON a.run_id = nw.run_id WHERE od.n > nw.n),
judged AS (
  SELECT p.*, (SELECT min(e.fetched_at) FROM events e WHERE e.venue_id = p.venue_id AND e.date = p.date AND e.time = p.time
               AND e.name = p.name AND e.snapshot_seq > p.seq) AS sold_out_at FROM pairs p)
SELECT CAST(t AS INTEGER) AS threshold, count(after) AS alerts, count(*) FILTER (after = 0) AS gone,
       count(*) FILTER (after > 0 AND sold_out_at IS NOT NULL) AS in_time,
       count(*) FILTER (after > 0 AND sold_out_at IS NULL) AS no_sellout,
       avg(epoch_us(sold_out_at) - epoch_us(fetched_at)) FILTER (after > 0 AND sold_out_at IS NOT NULL) / 3600000000 AS mean_hours
FROM generate_series(1, 100) g(t) LEFT JOIN judged ON before > t AND after <= t
GROUP BY t
