-- Per run: messages by outcome and minutes from fetch to first delivery.
WITH d AS (SELECT DISTINCT * FROM delivery_log),
m AS (
  SELECT message_id, run_id, chat_id, count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE status = 'failed' AND regexp_matches(error, '^(Forbidden|Bad Request)')) AS final,
         min(logged_at) FILTER (WHERE status = 'sent') AS taken_at
  FROM d GROUP BY ALL)
SELECT f.venue_id, m.run_id, count(*) AS messages, count(*) FILTER (WHERE sent > 0) AS delivered,
       count(*) FILTER (WHERE sent = 0 AND failed < 4 AND final = 0) AS waiting,
       count(*) FILTER (WHERE sent = 0 AND (failed >= 4 OR final > 0)) AS given_up,
       count(*) FILTER (WHERE sent >= 2) AS repeated,
       avg(epoch_us(taken_at) - epoch_us(f.started_at)) / 6e7 AS mean_minutes,
       max(epoch_us(taken_at) - epoch_us(f.started_at)) / 6e7 AS max_minutes
FROM m LEFT JOIN fetch_runs f ON f.run_id = m.run_id
GROUP BY f.venue_id, m.run_id
