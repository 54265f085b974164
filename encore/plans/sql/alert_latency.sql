-- Per venue and week of fetch: alerting runs, alerts, and hours from fetch to the run's last landed row.
WITH replayed AS (
  WITH d AS (SELECT DISTINCT * FROM performance_rows),
  acc AS (
    SELECT f.run_id, f.venue_id,
           row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
    FROM fetch_runs f
    WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
  r AS (
    SELECT a.venue_id, a.seq, a.run_id, d.date, d.time, d.name,
           TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
    FROM d JOIN acc a ON a.run_id = d.run_id),
  pairs AS (
    SELECT nw.venue_id, nw.run_id, nw.n AS a, od.n AS b
    FROM r nw LEFT JOIN r od
      ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
     AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
    WHERE nw.seq >= 2)
  SELECT venue_id, run_id FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
  UNION ALL
  SELECT venue_id, run_id FROM pairs WHERE b > 10 AND a <= 10),
per_run AS (
  SELECT x.venue_id, x.run_id, count(*) AS alerts, f.started_at AS fetched_at,
         (SELECT epoch_us(max(p.loaded_at)) FROM performance_rows p WHERE p.run_id = x.run_id) AS landed_us
  FROM replayed x JOIN fetch_runs f ON f.run_id = x.run_id
  GROUP BY x.venue_id, x.run_id, f.started_at)
SELECT venue_id, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start, count(*) AS runs,
       CAST(sum(alerts) AS BIGINT) AS alerts,
       sum((landed_us - epoch_us(fetched_at)) / 3.6e9 * alerts) / sum(alerts) AS avg_hours,
       max((landed_us - epoch_us(fetched_at)) / 3.6e9) AS max_hours
FROM per_run GROUP BY ALL
