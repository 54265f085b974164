-- Per venue: fetches by status, accepted snapshots, longest gap, newest accepted.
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
gaps AS (
  SELECT venue_id, count(*) AS accepted, max(gap) AS longest_gap_hours, max(fetched_at) AS last_accepted
  FROM (SELECT venue_id, fetched_at,
               (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY venue_id ORDER BY seq))) / 3.6e9 AS gap
        FROM acc) GROUP BY venue_id)
SELECT f.venue_id, count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'partial') AS partial, count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(any_value(g.accepted), 0) AS accepted, any_value(g.longest_gap_hours) AS longest_gap_hours,
       any_value(g.last_accepted) AS last_accepted
FROM fetch_runs f LEFT JOIN gaps g ON g.venue_id = f.venue_id GROUP BY f.venue_id
