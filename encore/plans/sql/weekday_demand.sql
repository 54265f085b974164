-- Per weekday of the current timetables: shows, sold-out shows, following chats.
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
  SELECT venue_id, date, time, name,
         bool_and(coalesce(n = 0, false) OR coalesce(tickets = 'Билетов нет', false)) AS sold_out
  FROM r WHERE seq = newest AND date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
  GROUP BY venue_id, date, time, name),
w AS (
  SELECT DISTINCT lower(day_of_week) AS weekday, venue_id, date, time, name
  FROM r WHERE seq = newest AND date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL AND day_of_week IS NOT NULL),
s AS (
  SELECT w.weekday, count(*) AS shows, count(*) FILTER (WHERE k.sold_out) AS sold_out
  FROM w JOIN k USING (venue_id, date, time, name) GROUP BY w.weekday)
SELECT s.weekday, s.shows, s.sold_out,
       (SELECT count(DISTINCT chat_id) FROM subscriptions x WHERE lower(x.day_of_week) = s.weekday) AS subscribers
FROM s
