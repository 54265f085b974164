-- Alerts for tickets that appeared although the show had been on sale and never sold out since.
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at AS fetched_at,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
  FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
r AS (
  SELECT a.seq, a.fetched_at AS taken_at, d.*, TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id
  WHERE d.date IS NOT NULL AND d.time IS NOT NULL AND d.name IS NOT NULL),
k AS (
  SELECT venue_id, seq, taken_at, date, time, name, bool_or(coalesce(n > 0, false)) AS on_sale,
         bool_and(coalesce(n = 0, false) OR coalesce(tickets = 'Билетов нет', false)) AS sold_out, count(n) AS counted
  FROM r GROUP BY venue_id, seq, taken_at, date, time, name),
alerts AS (
  SELECT nw.venue_id, nw.seq, nw.run_id, nw.date, nw.time, nw.name, count(*) AS alerts
  FROM r nw LEFT JOIN r od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1 AND od.date = nw.date
   AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq >= 2 AND nw.n > 0 AND (od.n IS NULL OR od.n = 0)
  GROUP BY ALL),
seen AS (
  SELECT a.*, (SELECT max(k.seq) FROM k WHERE k.venue_id = a.venue_id AND k.date = a.date AND k.time = a.time
                AND k.name = a.name AND k.seq < a.seq AND k.on_sale) AS m
  FROM alerts a)
SELECT s.venue_id, s.seq AS snapshot_seq, s.run_id, s.date, s.time, s.name, s.alerts, s.m AS last_on_sale,
       CASE WHEN p.seq IS NULL THEN 'unlisted' WHEN p.counted = 0 THEN 'no_count' ELSE 'several_cards' END AS cause
FROM seen s LEFT JOIN k p ON p.venue_id = s.venue_id AND p.seq = s.seq - 1 AND p.date = s.date AND p.time = s.time
 AND p.name = s.name
WHERE s.m IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM k WHERE k.venue_id = s.venue_id AND k.date = s.date AND k.time = s.time AND k.name = s.name
   AND k.seq > s.m AND k.seq < s.seq AND k.sold_out)
