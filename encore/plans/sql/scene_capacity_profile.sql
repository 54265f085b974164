-- Per venue and scene: shows, their mean and largest first ticket count, and how many ever sold out.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
r AS (
  SELECT a.seq, d.venue_id, d.date, d.time, d.name, d.scene, d.tickets,
         TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id
  WHERE d.date IS NOT NULL AND d.time IS NOT NULL AND d.name IS NOT NULL AND d.scene IS NOT NULL),
s AS (
  SELECT venue_id, date, time, name, scene, seq, max(n) AS c,
         bool_and(coalesce(n = 0, false) OR coalesce(tickets = 'Билетов нет', false)) AS sold_out
  FROM r GROUP BY ALL),
shows AS (
  SELECT venue_id, date, time, name, scene,
         (SELECT x.c FROM s x WHERE x.venue_id = s.venue_id AND x.date = s.date AND x.time = s.time
            AND x.name = s.name AND x.scene = s.scene AND x.c IS NOT NULL ORDER BY x.seq LIMIT 1) AS first_c,
         bool_or(sold_out) AS ever
  FROM s GROUP BY venue_id, date, time, name, scene)
SELECT venue_id, scene, count(*) AS shows, avg(first_c) AS avg_first_count,
       max(first_c) AS max_first_count, count(*) FILTER (WHERE ever) AS sold_out_shows
FROM shows GROUP BY venue_id, scene
