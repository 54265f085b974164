-- Runs that landed after a later-fetched run of the same venue had landed.
WITH runs AS (SELECT run_id, venue_id, min(fetched_at) AS fetched_at, min(loaded_at) AS landed
              FROM performance_rows GROUP BY run_id, venue_id),
x AS (
  SELECT a.run_id, a.venue_id, a.fetched_at, a.landed, count(*) AS overtaken_by
  FROM runs a JOIN runs b ON b.venue_id = a.venue_id
   AND (b.fetched_at > a.fetched_at OR (b.fetched_at = a.fetched_at AND b.run_id > a.run_id))
   AND b.landed < a.landed
  GROUP BY ALL)
SELECT run_id, venue_id, fetched_at, landed, overtaken_by, (epoch_us(landed) - epoch_us(fetched_at)) / 3.6e9 AS delay_hours
FROM x
