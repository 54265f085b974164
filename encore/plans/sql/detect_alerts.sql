-- Ticket alerts of each venue's newest snapshot against the one before it.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
cards AS (SELECT run_id, count(*) AS cards FROM d GROUP BY run_id),
acc AS (
  SELECT f.run_id, f.venue_id,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq,
         count(*) OVER (PARTITION BY f.venue_id) AS newest
  FROM fetch_runs f JOIN cards c ON c.run_id = f.run_id
  WHERE f.status = 'success'),
r AS (
  SELECT a.venue_id, a.seq, a.newest, a.run_id, d.date, d.time, d.name,
         TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id),
pairs AS (
  SELECT nw.venue_id, nw.run_id, nw.date, nw.time, nw.name, nw.n AS a, od.n AS b
  FROM r nw LEFT JOIN r od
    ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
   AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq = nw.newest AND nw.seq >= 2)
SELECT venue_id, run_id, date, time, name, 'Появились билеты на спектакль' AS message
FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
UNION ALL
SELECT venue_id, run_id, date, time, name, 'Осталось мало билетов: ' || CAST(a AS VARCHAR)
FROM pairs WHERE b > 10 AND a <= 10
ORDER BY date, time, name, message
