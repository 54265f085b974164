-- Shows by the weekday and hour at which they went on sale.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at AS fetched_at,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
r AS (
  SELECT a.seq, a.fetched_at AS taken_at, d.*, TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id
  WHERE d.date IS NOT NULL AND d.time IS NOT NULL AND d.name IS NOT NULL),
k AS (
  SELECT venue_id, seq, taken_at, date, time, name, bool_or(coalesce(n > 0, false)) AS on_sale,
         bool_and(coalesce(n = 0, false) OR coalesce(tickets = 'Билетов нет', false)) AS sold_out, count(n) AS counted
  FROM r GROUP BY venue_id, seq, taken_at, date, time, name),
s AS (
  SELECT venue_id, date, time, name, min(seq) FILTER (WHERE on_sale) AS first_seq,
         min(taken_at) FILTER (WHERE on_sale) AS opened, min(taken_at) FILTER (WHERE sold_out) AS sold
  FROM k GROUP BY venue_id, date, time, name)
SELECT venue_id, isodow(opened) AS weekday, hour(opened) AS hour, count(*) AS openings,
       count(DISTINCT name) AS titles, count(*) FILTER (WHERE sold > opened) AS sold_out,
       avg((epoch_us(sold) - epoch_us(opened)) / 8.64e10) FILTER (WHERE sold > opened) AS mean_days_to_sellout
FROM s WHERE first_seq > 1 GROUP BY ALL
