WITH chained AS (
  SELECT product_key, sku, version, valid_from, sale_price,
         lag(sale_price) OVER (PARTITION BY sku ORDER BY valid_from, product_key) AS previous_price
  FROM product_versions WHERE product_key <> -1
)
SELECT *, CAST(sale_price - previous_price AS DOUBLE) * 100
            / nullif(CAST(previous_price AS DOUBLE), 0) AS change_pct
FROM chained ORDER BY sku, valid_from, product_key
