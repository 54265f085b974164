-- Distinct raw rows with their copy counts.
SELECT run_id, venue_id, fetched_at, loaded_at, date, day_of_week, type, name, age, time, scene, tickets, price,
       count(*) AS copies
FROM performance_rows
GROUP BY ALL
