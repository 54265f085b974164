-- Usable fetches: status 'success' with at least one row, numbered per venue.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
cards AS (SELECT run_id, count(*) AS cards FROM d GROUP BY run_id),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at AS fetched_at, c.cards
  FROM fetch_runs f JOIN cards c ON c.run_id = f.run_id
  WHERE f.status = 'success')
SELECT venue_id,
       row_number() OVER (PARTITION BY venue_id ORDER BY fetched_at, run_id) AS snapshot_seq,
       run_id, fetched_at, cards
FROM acc
