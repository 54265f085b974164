-- Kept-snapshot alerts per whole fetch hour and kind.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
runs AS (
  SELECT f.run_id, f.venue_id, f.started_at AS fetched_at, min(d.loaded_at) AS first_loaded,
         max(d.loaded_at) AS landed
  FROM fetch_runs f JOIN d ON d.run_id = f.run_id
  WHERE f.status = 'success' GROUP BY f.run_id, f.venue_id, f.started_at),
judged AS (
  SELECT r.*, coalesce(r.fetched_at <= (
           SELECT max(e.fetched_at) FROM runs e
           WHERE e.venue_id = r.venue_id
             AND (e.landed < r.landed
                  OR (e.landed = r.landed AND (e.fetched_at < r.fetched_at
                      OR (e.fetched_at = r.fetched_at AND e.run_id < r.run_id))))), false) AS set_aside
  FROM runs r),
acc AS (
  SELECT run_id, venue_id, fetched_at,
         row_number() OVER (PARTITION BY venue_id ORDER BY fetched_at, run_id) AS seq
  FROM judged WHERE NOT set_aside),
r AS (
  SELECT a.venue_id, a.seq, a.run_id, a.fetched_at, d.date, d.time, d.name,
         TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id),
pairs AS (
  SELECT nw.venue_id, nw.seq, nw.run_id, nw.fetched_at, nw.date, nw.time, nw.name, nw.n AS a, od.n AS b
  FROM r nw LEFT JOIN r od
    ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
   AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq >= 2),
alerts AS (
  SELECT venue_id, run_id, fetched_at, date, time, name, 'Появились билеты на спектакль' AS message
  FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
  UNION ALL
  SELECT venue_id, run_id, fetched_at, date, time, name, 'Осталось мало билетов: ' || CAST(a AS VARCHAR)
  FROM pairs WHERE b > 10 AND a <= 10)
SELECT date_trunc('hour', fetched_at) AS window_start,
       CASE WHEN message = 'Появились билеты на спектакль' THEN 'available' ELSE 'low' END AS kind,
       count(*) AS alerts, count(DISTINCT venue_id) AS venues
FROM alerts GROUP BY ALL
