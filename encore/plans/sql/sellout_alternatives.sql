-- For each sell-out, the nearest other date of the title among all timetables of that moment.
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
calendar AS (
  SELECT CAST(g AS DATE) AS day, day(g) || ' ' || ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа', 'сентября', 'октября', 'ноября', 'декабря'][month(g)] AS date
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(g)),
dated AS (
  SELECT e.*, (SELECT min(c.day) FROM calendar c WHERE c.date = e.date AND c.day >= CAST(e.fetched_at AS DATE)) AS day FROM events e),
pairs AS (
  SELECT e.venue_id, e.snapshot_seq, e.date, e.time, e.name, e.day, k.venue_id AS other_venue_id, k.date AS other_date,
         k.time AS other_time, k.name AS other_name, k.max_n AS tickets_left, CAST(e.fetched_at AS DATE) AS today,
         (SELECT min(c.day) FROM calendar c WHERE c.date = k.date AND c.day >= CAST(k.fetched_at AS DATE)) AS other_day
  FROM dated e JOIN k ON lower(trim(k.name)) = lower(trim(e.name)) AND k.on_sale
   AND k.seq = (SELECT max(a.seq) FROM acc a WHERE a.venue_id = k.venue_id AND a.fetched_at <= e.fetched_at)
  WHERE e.day IS NOT NULL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id, snapshot_seq, date, time, name
                               ORDER BY abs(other_day - day), other_day, other_time, other_venue_id, other_name) AS place
  FROM pairs WHERE other_day >= today)
SELECT e.venue_id, e.snapshot_seq, e.date, e.time, e.name, b.other_venue_id, b.other_date, b.other_time, b.other_name,
       b.tickets_left, b.other_day - b.day AS days_apart
FROM dated e LEFT JOIN best b ON b.venue_id = e.venue_id AND b.snapshot_seq = e.snapshot_seq AND b.date = e.date
 AND b.time = e.time AND b.name = e.name AND b.place = 1
WHERE e.day IS NOT NULL
