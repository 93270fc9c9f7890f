WITH grouped AS (
  SELECT p.sku, p.name, p.category, sum(s.sold) AS units_sold,
         sum(s.closing_stock) // count(*) AS mean_stock, sum(s.shrinkage) AS shrinkage
  FROM stock_snapshots s JOIN product_versions p ON p.product_key = s.product_key AND p.is_current
  GROUP BY 1, 2, 3
)
SELECT sku, name, category, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(mean_stock AS BIGINT) AS mean_stock,
       CAST(CASE WHEN mean_stock > 0 THEN units_sold // mean_stock ELSE 0 END AS BIGINT)
         AS turnover,
       CAST(shrinkage AS BIGINT) AS shrinkage
FROM grouped
ORDER BY turnover DESC, sku NULLS FIRST, name NULLS FIRST, category NULLS FIRST
LIMIT 20
