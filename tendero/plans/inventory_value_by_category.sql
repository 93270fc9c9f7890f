WITH latest AS (
  SELECT max(date_key) AS date_key FROM stock_snapshots
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT p.category, CAST(sum(s.closing_stock) AS BIGINT) AS stock,
       CAST(sum(s.stock_value) AS DECIMAL(28,2)) AS value,
       count(DISTINCT s.product_key) AS products, count(DISTINCT s.store_key) AS stores
FROM stock_snapshots s JOIN latest USING (date_key)
JOIN product_versions p ON p.product_key = s.product_key AND p.is_current
GROUP BY 1 ORDER BY value DESC
