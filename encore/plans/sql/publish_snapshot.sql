-- The serving timetable after publishing: each venue's newest accepted snapshot, typed, rows once.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq,
         count(*) OVER (PARTITION BY f.venue_id) AS newest
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d))
SELECT d.venue_id, d.run_id, d.date, d.day_of_week, d.type, d.name, d.age, d.time, d.scene, d.tickets, d.price,
       TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS tickets_num,
       TRY_CAST(NULLIF(regexp_extract(d.price, '[0-9]+'), '') AS INTEGER) AS min_price,
       TRY_CAST(CASE WHEN len(regexp_extract_all(d.price, '[0-9]+')) = 2
                     THEN regexp_extract_all(d.price, '[0-9]+')[2]
                     ELSE regexp_extract_all(d.price, '[0-9]+')[1] END AS INTEGER) AS max_price
FROM d JOIN acc a ON a.run_id = d.run_id
WHERE a.seq = a.newest
