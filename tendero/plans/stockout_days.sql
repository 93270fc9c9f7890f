WITH zero AS (
  SELECT DISTINCT product_key, store_key, date_key FROM stock_snapshots WHERE closing_stock = 0
),
islands AS (
  SELECT product_key, store_key,
         CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)
           - CAST(row_number() OVER (PARTITION BY product_key, store_key ORDER BY date_key) AS INT)
           AS island
  FROM zero
),
runs AS (
  SELECT product_key, store_key, max(n) AS longest_zero_run FROM (
    SELECT product_key, store_key, island, count(*) AS n FROM islands GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT s.product_key, s.store_key, count(DISTINCT s.date_key) AS snapshot_days,
       count(DISTINCT s.date_key) FILTER (WHERE s.closing_stock = 0) AS zero_days,
       CAST(coalesce(any_value(r.longest_zero_run), 0) AS BIGINT) AS longest_zero_run
FROM stock_snapshots s LEFT JOIN runs r USING (product_key, store_key)
GROUP BY 1, 2 ORDER BY 1, 2
