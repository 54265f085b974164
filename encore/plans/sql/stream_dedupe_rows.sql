-- Each distinct raw row once.
SELECT DISTINCT * FROM performance_rows
