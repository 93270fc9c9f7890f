SELECT p.category, count(*) AS lines, count(*) FILTER (WHERE f.discount > 0) AS discounted_lines,
       CAST(sum(f.discount) AS DECIMAL(28,2)) AS discounts,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.discount) AS DOUBLE) * 100
         / nullif(CAST(sum(f.total) AS DOUBLE) + CAST(sum(f.discount) AS DOUBLE), 0) AS discount_pct
FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key AND p.is_current
GROUP BY 1 ORDER BY 1
