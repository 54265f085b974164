-- Shows absent from a later snapshot that still lists their date.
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
last AS (SELECT venue_id, date, time, name, max(seq) AS last_seq FROM k GROUP BY venue_id, date, time, name)
SELECT l.venue_id, l.date, l.time, l.name, l.last_seq, a.fetched_at AS last_seen
FROM last l JOIN acc a ON a.venue_id = l.venue_id AND a.seq = l.last_seq
WHERE EXISTS (SELECT 1 FROM r WHERE r.venue_id = l.venue_id AND r.seq > l.last_seq AND r.date = l.date)
