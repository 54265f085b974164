-- Raw rows with the first digit run of tickets and the min/max price runs.
SELECT *,
  TRY_CAST(NULLIF(regexp_extract(tickets, '[0-9]+'), '') AS INTEGER) AS tickets_num,
  TRY_CAST(NULLIF(regexp_extract(price, '[0-9]+'), '') AS INTEGER) AS min_price,
  TRY_CAST(CASE WHEN len(regexp_extract_all(price, '[0-9]+')) = 2
                THEN regexp_extract_all(price, '[0-9]+')[2]
                ELSE regexp_extract_all(price, '[0-9]+')[1] END AS INTEGER) AS max_price
FROM performance_rows
