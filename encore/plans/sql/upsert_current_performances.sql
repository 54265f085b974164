-- One row per show ever seen, values from the newest snapshot holding it.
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
  GROUP BY r.venue_id, r.seq, a.fetched_at, a.newest, r.date, r.time, r.name, r.scene HAVING count(*) = 1)
SELECT venue_id, date, time, name, scene,
       arg_max_null(day_of_week, seq) AS day_of_week, arg_max_null(type, seq) AS type, arg_max_null(age, seq) AS age,
       arg_max_null(tickets, seq) AS tickets, arg_max_null(price, seq) AS price, arg_max_null(tickets_num, seq) AS tickets_num,
       max(seq) = any_value(newest) AS listed, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM u GROUP BY venue_id, date, time, name, scene
