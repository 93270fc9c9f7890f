WITH latest AS (
  SELECT max(date_key) AS date_key FROM stock_snapshots
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT t.store_code, t.store_name, t.city, CAST(sum(s.closing_stock) AS BIGINT) AS stock,
       CAST(sum(s.stock_value) AS DECIMAL(28,2)) AS value,
       count(DISTINCT s.product_key) AS products
FROM stock_snapshots s JOIN latest USING (date_key)
JOIN store_versions t ON t.store_key = s.store_key AND t.is_current
GROUP BY 1, 2, 3 ORDER BY stock DESC
