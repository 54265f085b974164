-- Per venue and fetch day, the day's last snapshot: listed, on sale, sold out, tickets left.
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
daily AS (
  SELECT venue_id, CAST(fetched_at AS DATE) AS day, run_id, seq FROM acc
  QUALIFY row_number() OVER (PARTITION BY venue_id, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, run_id DESC) = 1)
SELECT dl.venue_id, dl.day, dl.run_id,
       (SELECT count(*) FROM k WHERE k.venue_id = dl.venue_id AND k.seq = dl.seq) AS listed,
       (SELECT count(*) FROM k WHERE k.venue_id = dl.venue_id AND k.seq = dl.seq AND k.on_sale) AS on_sale,
       (SELECT count(*) FROM k WHERE k.venue_id = dl.venue_id AND k.seq = dl.seq AND k.sold_out) AS sold_out,
       (SELECT CAST(coalesce(sum(coalesce(n, 0)), 0) AS BIGINT) FROM r WHERE r.venue_id = dl.venue_id AND r.seq = dl.seq) AS tickets_left
FROM daily dl
