WITH per_product AS (
  SELECT p.product_key, p.sku, p.name, p.category, sum(f.total) AS sales,
         sum(CASE WHEN f.date_key >= 20241001 THEN f.total ELSE 0 END) AS recent,
         sum(CASE WHEN f.date_key >= 20240701 AND f.date_key < 20241001 THEN f.total ELSE 0 END)
           AS previous
  FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key AND p.is_current
  GROUP BY 1, 2, 3, 4
),
rated AS (
  SELECT *, sales * 100 / sum(sales) OVER () AS share,
         (recent - previous) * 100 / nullif(previous, 0) AS growth
  FROM per_product
)
SELECT product_key, sku, name, category, CAST(sales AS DECIMAL(28,2)) AS sales,
       CAST(round(share, 2) AS DECIMAL(10,2)) AS share_pct,
       CAST(CASE WHEN previous > 0 THEN round(growth, 2) ELSE 0 END AS DECIMAL(10,2)) AS growth_pct,
       CASE WHEN previous <= 0 THEN 'PERRO'
            WHEN share >= 10 AND growth >= 10 THEN 'ESTRELLA'
            WHEN share >= 10 THEN 'VACA'
            WHEN growth >= 10 THEN 'INTERROGANTE'
            ELSE 'PERRO' END AS bcg_class
FROM rated ORDER BY sales DESC, product_key
