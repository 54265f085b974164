-- Raw rows failing a key or calendar rule, with the failed rules in order.
WITH c AS (
  SELECT run_id, venue_id, date, day_of_week, time, name,
         [CASE WHEN date IS NULL OR time IS NULL OR name IS NULL THEN 'null_key' END,
          CASE WHEN time IS NOT NULL AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_time' END,
          CASE WHEN date IS NOT NULL AND NOT coalesce(
                 regexp_full_match(date, '[1-9][0-9]? (января|февраля|марта|апреля|мая|июня|июля|августа|сентября|октября|ноября|декабря)')
                 AND CAST(regexp_extract(date, '^([0-9]+) ', 1) AS INTEGER)
                     <= CASE regexp_extract(date, ' (.*)$', 1) WHEN 'января' THEN 31 WHEN 'февраля' THEN 29 WHEN 'марта' THEN 31 WHEN 'апреля' THEN 30 WHEN 'мая' THEN 31 WHEN 'июня' THEN 30 WHEN 'июля' THEN 31 WHEN 'августа' THEN 31 WHEN 'сентября' THEN 30 WHEN 'октября' THEN 31 WHEN 'ноября' THEN 30 WHEN 'декабря' THEN 31 END, false)
               THEN 'bad_date' END,
          CASE WHEN coalesce(lower(day_of_week) IN ('понедельник', 'вторник', 'среда', 'четверг', 'пятница',
                                                   'суббота', 'воскресенье'), false)
               THEN NULL ELSE 'bad_weekday' END] AS checks
  FROM performance_rows)
SELECT run_id, venue_id, date, day_of_week, time, name, list_filter(checks, lambda x: x IS NOT NULL) AS failed
FROM c WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
