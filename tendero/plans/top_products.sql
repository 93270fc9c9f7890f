SELECT p.sku, p.name, p.category, p.brand,
       CAST(sum(f.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.margin) AS DECIMAL(28,2)) AS margin,
       count(DISTINCT f.store_key) AS stores
FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key AND p.is_current
GROUP BY 1, 2, 3, 4
ORDER BY units DESC, sku NULLS FIRST, name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST
LIMIT 20
