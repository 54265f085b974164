-- Share of tickets left per title and number of days before the show.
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
  SELECT venue_id, seq, run_id, date, time, name, scene, any_value(CASE WHEN tickets = 'Билетов нет' THEN 0 ELSE n END) AS n
  FROM r WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
  GROUP BY venue_id, seq, run_id, date, time, name, scene HAVING count(*) = 1),
calendar AS (
  SELECT CAST(g AS DATE) AS day, day(g) || ' ' || ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа', 'сентября', 'октября', 'ноября', 'декабря'][month(g)] AS date
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(g)),
dated AS (
  SELECT u.*, CAST(a.fetched_at AS DATE) AS seen,
         (SELECT min(c.day) FROM calendar c WHERE c.date = u.date AND c.day >= CAST(a.fetched_at AS DATE)) AS day
  FROM u JOIN acc a ON a.run_id = u.run_id WHERE u.n IS NOT NULL),
daily AS (
  SELECT *, max(n) OVER (PARTITION BY venue_id, date, time, name, scene, day) AS most,
         row_number() OVER (PARTITION BY venue_id, date, time, name, scene, day, seen ORDER BY seq DESC) AS place
  FROM dated WHERE day IS NOT NULL)
SELECT name, day - seen AS days_before, count(*) AS shows, CAST(sum(n) AS BIGINT) AS tickets_left, sum(n) / sum(most) AS share_left
FROM daily WHERE place = 1 AND most > 0 GROUP BY name, day - seen
