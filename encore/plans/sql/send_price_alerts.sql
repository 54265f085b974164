-- Changed price ranges, sent to followers of the title and of the weekday.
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
amounts AS (
  SELECT price, list_filter(list_transform(
           regexp_extract_all(price, '[0-9]{1,3}(?:[ \x{00A0}][0-9]{3}\b)+|[0-9]+'),
           lambda x: TRY_CAST(regexp_replace(x, '[^0-9]', '', 'g') AS INTEGER)), lambda x: x IS NOT NULL) AS found
  FROM (SELECT DISTINCT price FROM d WHERE price IS NOT NULL)),
u AS (
  SELECT r.*, list_min(a.found) AS low, list_max(a.found) AS high
  FROM r JOIN amounts a ON a.price = r.price
  WHERE len(a.found) > 0 AND NOT EXISTS (
    SELECT 1 FROM r o WHERE o.venue_id = r.venue_id AND o.seq = r.seq AND o.date = r.date AND o.time = r.time
      AND o.name = r.name AND o.scene IS NOT DISTINCT FROM r.scene
      AND (o.day_of_week, o.type, o.age, o.tickets, o.price, o.fetched_at, o.loaded_at)
          IS DISTINCT FROM (r.day_of_week, r.type, r.age, r.tickets, r.price, r.fetched_at, r.loaded_at))),
pairs AS (
  SELECT nw.*, od.low AS low_before, od.high AS high_before, od.n AS n_before,
         od.low <> nw.low OR od.high <> nw.high AS changed
  FROM u nw JOIN u od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1 AND od.date = nw.date
   AND od.time = nw.time AND od.name = nw.name AND od.scene IS NOT DISTINCT FROM nw.scene),
texts AS (
  SELECT *, coalesce(date, 'None') || chr(10) || coalesce(day_of_week, 'None') || chr(10) || coalesce(type, 'None') || chr(10) || coalesce(name, 'None') || chr(10) 
         || coalesce(age, 'None') || chr(10) || coalesce(time, 'None') || chr(10) || coalesce(scene, 'None') || chr(10) 
         || coalesce(tickets, 'None') || chr(10) || coalesce(price, 'None') || chr(10) AS body,
         chr(10) || '*Новая цена: ' || CASE WHEN low = high THEN '' || low ELSE 'от ' || low || ' до ' || high END
         || ' ₽*' AS message
  FROM pairs WHERE changed)
SELECT venue_id, seq AS snapshot_seq, run_id, chat_id, 'title' AS route, name AS matched, date, time, name, scene,
       low_before, high_before, low AS low_after, high AS high_after,
       '*Подписка на спектакль: ' || name || '*' || chr(10) || body || message AS text
FROM texts JOIN subscriptions s ON lower(s.perf_name) = lower(name)
UNION ALL
SELECT venue_id, seq, run_id, chat_id, 'weekday', t.day_of_week, date, time, name, scene,
       low_before, high_before, low, high,
       '*Подписка на день недели: ' || t.day_of_week || '*' || chr(10) || body || message
FROM texts t JOIN subscriptions s ON lower(s.day_of_week) = lower(t.day_of_week)
