-- Texts of a chat's refresh in order, each put into the current message if it fits, else into the next.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM performance_rows),
cards AS (SELECT run_id, count(*) AS cards FROM d GROUP BY run_id),
acc AS (
  SELECT f.run_id, f.venue_id,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq,
         count(*) OVER (PARTITION BY f.venue_id) AS newest
  FROM fetch_runs f JOIN cards c ON c.run_id = f.run_id
  WHERE f.status = 'success'),
r AS (
  SELECT a.venue_id, a.seq, a.newest, a.run_id, d.date, d.time, d.name,
         TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM d JOIN acc a ON a.run_id = d.run_id),
pairs AS (
  SELECT nw.venue_id, nw.run_id, nw.date, nw.time, nw.name, nw.n AS a, od.n AS b
  FROM r nw LEFT JOIN r od
    ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
   AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq = nw.newest AND nw.seq >= 2),
alerts AS (
  SELECT venue_id, run_id, date, time, name, 'Появились билеты на спектакль' AS message
  FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
  UNION ALL
  SELECT venue_id, run_id, date, time, name, 'Осталось мало билетов: ' || CAST(a AS VARCHAR)
  FROM pairs WHERE b > 10 AND a <= 10),
det AS (
  SELECT al.venue_id, al.run_id, al.message, d.date, d.day_of_week, d.type, d.name, d.age, d.time,
         d.scene, d.tickets, d.price,
         coalesce(d.date, 'None') || chr(10) || coalesce(d.day_of_week, 'None') || chr(10)
         || coalesce(d.type, 'None') || chr(10) || coalesce(d.name, 'None') || chr(10)
         || coalesce(d.age, 'None') || chr(10) || coalesce(d.time, 'None') || chr(10)
         || coalesce(d.scene, 'None') || chr(10) || coalesce(d.tickets, 'None') || chr(10)
         || coalesce(d.price, 'None') || chr(10) AS body
  FROM alerts al JOIN d ON d.run_id = al.run_id AND d.date = al.date AND d.time = al.time AND d.name = al.name),
deliveries AS (
  SELECT det.venue_id, det.run_id, s.chat_id, 'title' AS route, det.name AS matched,
         '*Подписка на спектакль: ' || coalesce(det.name, 'None') || '*' || chr(10) || det.body || chr(10)
         || '*' || det.message || '*' AS text,
         det.date, det.time, det.name, det.message
  FROM det JOIN subscriptions s ON lower(s.perf_name) = lower(det.name)
  UNION ALL
  SELECT det.venue_id, det.run_id, s.chat_id, 'weekday', det.day_of_week,
         '*Подписка на день недели: ' || coalesce(det.day_of_week, 'None') || '*' || chr(10) || det.body
         || chr(10) || '*' || det.message || '*',
         det.date, det.time, det.name, det.message
  FROM det JOIN subscriptions s ON lower(s.day_of_week) = lower(det.day_of_week)),
firsts AS (
  SELECT venue_id, run_id, chat_id, text, min((date, time)) AS shown FROM deliveries GROUP BY venue_id, run_id, chat_id, text),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id, run_id, chat_id ORDER BY shown, text) AS place FROM firsts),
packed AS (
  SELECT venue_id, run_id, chat_id, place, text, 1 AS part, length(text) AS used FROM placed WHERE place = 1
  UNION ALL
  SELECT p.venue_id, p.run_id, p.chat_id, p.place, p.text,
         CASE WHEN k.used + 2 + length(p.text) <= 4096 THEN k.part ELSE k.part + 1 END,
         CASE WHEN k.used + 2 + length(p.text) <= 4096 THEN k.used + 2 + length(p.text) ELSE length(p.text) END
  FROM packed k JOIN placed p ON p.venue_id = k.venue_id AND p.run_id = k.run_id AND p.chat_id = k.chat_id AND p.place = k.place + 1)
SELECT venue_id, run_id, chat_id, part, count(*) AS texts, string_agg(text, chr(10) || chr(10) ORDER BY place) AS text
FROM packed GROUP BY venue_id, run_id, chat_id, part
