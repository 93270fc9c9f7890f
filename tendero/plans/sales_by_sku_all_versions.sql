SELECT p.sku, CAST(sum(f.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.margin) AS DECIMAL(28,2)) AS margin,
       count(DISTINCT f.product_key) AS versions_sold
FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key
GROUP BY 1 ORDER BY sales DESC, sku
