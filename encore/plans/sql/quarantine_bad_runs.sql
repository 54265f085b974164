-- Fetch runs that cannot serve as snapshots, with the reason.
SELECT run_id, venue_id, started_at,
       CASE WHEN status = 'failed' THEN 'failed' WHEN status = 'partial' THEN 'partial'
            WHEN status = 'success' THEN 'no_rows' ELSE 'unknown_status' END AS reason,
       http_status, error
FROM fetch_runs f
WHERE status IS DISTINCT FROM 'success'
   OR (NOT EXISTS (SELECT 1 FROM performance_rows p WHERE p.run_id = f.run_id)
       AND NOT EXISTS (SELECT 1 FROM timetable_pages t WHERE t.run_id = f.run_id))
