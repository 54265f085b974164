-- Measures of the current shows for every subset of four dimensions.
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
  SELECT r.venue_id, r.seq, a.fetched_at, a.newest, r.date, r.time, r.name, r.scene,
         any_value(r.day_of_week) AS day_of_week, any_value(r.type) AS type, any_value(r.age) AS age,
         any_value(r.tickets) AS tickets, any_value(r.price) AS price, any_value(r.n) AS tickets_num
  FROM r JOIN acc a ON a.run_id = r.run_id
  WHERE r.date IS NOT NULL AND r.time IS NOT NULL AND r.name IS NOT NULL
  GROUP BY r.venue_id, r.seq, a.fetched_at, a.newest, r.date, r.time, r.name, r.scene HAVING count(*) = 1),
shows AS (
  SELECT venue_id, date, time, name, scene,
         arg_max_null(day_of_week, seq) AS day_of_week, arg_max_null(type, seq) AS type, arg_max_null(age, seq) AS age,
         arg_max_null(tickets, seq) AS tickets, arg_max_null(price, seq) AS price, arg_max_null(tickets_num, seq) AS tickets_num,
         max(seq) = any_value(newest) AS listed, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM u GROUP BY venue_id, date, time, name, scene),
sales AS (
  SELECT nw.venue_id, nw.date, nw.time, nw.name, nw.scene, sum(od.tickets_num - nw.tickets_num) AS sold
  FROM u nw JOIN u od ON od.venue_id = nw.venue_id AND od.seq + 1 = nw.seq AND od.date = nw.date
   AND od.time = nw.time AND od.name = nw.name AND od.scene IS NOT DISTINCT FROM nw.scene
  WHERE nw.tickets_num < od.tickets_num GROUP BY nw.venue_id, nw.date, nw.time, nw.name, nw.scene),
facts AS (
  SELECT s.venue_id, lower(s.day_of_week) AS weekday, s.type, s.age, s.listed, s.tickets, s.tickets_num, x.sold
  FROM shows s LEFT JOIN sales x ON x.venue_id = s.venue_id AND x.date = s.date AND x.time = s.time AND x.name = s.name
   AND x.scene IS NOT DISTINCT FROM s.scene)
SELECT concat_ws(',', CASE WHEN grouping(venue_id) = 0 THEN 'venue_id' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(age) = 0 THEN 'age' END) AS grouped_by,
       venue_id, weekday, type, age, count(*) AS shows, count(*) FILTER (listed) AS listed,
       count(*) FILTER (tickets_num = 0 OR tickets = 'Билетов нет') AS sold_out,
       CAST(coalesce(sum(tickets_num) FILTER (listed), 0) AS BIGINT) AS tickets_left, CAST(coalesce(sum(sold), 0) AS BIGINT) AS tickets_sold
FROM facts GROUP BY CUBE (venue_id, weekday, type, age) HAVING count(*) > 0
