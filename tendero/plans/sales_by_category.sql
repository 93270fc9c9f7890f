SELECT p.category, p.subcategory, count(DISTINCT f.product_key) AS products,
       CAST(sum(f.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.margin) AS DECIMAL(28,2)) AS margin,
       CAST(sum(f.margin) AS DOUBLE) / nullif(CAST(sum(f.total) AS DOUBLE), 0) * 100 AS margin_pct,
       CAST(sum(f.total) AS DOUBLE) / count(f.total) AS avg_line
FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key AND p.is_current
GROUP BY 1, 2 ORDER BY sales DESC
