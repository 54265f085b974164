-- Shapes of ticket and price labels, digit runs replaced by '#'.
WITH s AS (
  SELECT 'tickets' AS field, regexp_replace(tickets, '[0-9]+', '#', 'g') AS shape, venue_id, fetched_at FROM performance_rows
  UNION ALL
  SELECT 'price', regexp_replace(price, '[0-9]+', '#', 'g'), venue_id, fetched_at FROM performance_rows)
SELECT field, shape, count(*) AS rows, count(DISTINCT venue_id) AS venues, min(fetched_at) AS first_seen
FROM s GROUP BY field, shape
