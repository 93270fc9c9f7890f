WITH delays AS (
  SELECT CAST(sold_at AS DATE) AS sale_date,
         CAST(epoch_us(loaded_at) - epoch_us(sold_at) AS DOUBLE) / 3600000000.0 AS delay
  FROM pos_feed WHERE sold_at IS NOT NULL AND loaded_at IS NOT NULL
)
SELECT sale_date, count(*) AS lines, avg(delay) AS mean_delay_hours,
       max(delay) AS max_delay_hours, count(*) FILTER (WHERE delay > 24) AS lines_over_24h
FROM delays GROUP BY 1 ORDER BY 1
