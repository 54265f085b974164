-- Keys held by several distinct rows of one run.
SELECT run_id, venue_id, date, time, name, count(*) AS cards, count(DISTINCT scene) AS scenes
FROM (SELECT DISTINCT * FROM performance_rows)
WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL
GROUP BY run_id, venue_id, date, time, name HAVING count(*) >= 2
