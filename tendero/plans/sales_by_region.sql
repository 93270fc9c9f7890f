SELECT s.region, count(DISTINCT f.store_key) AS stores, count(DISTINCT f.ticket_id) AS tickets,
       CAST(sum(f.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.margin) AS DECIMAL(28,2)) AS margin,
       CAST(sum(f.total) AS DOUBLE) / count(f.total) AS avg_line
FROM ticket_facts f JOIN store_versions s ON s.store_key = f.store_key AND s.is_current
GROUP BY 1 ORDER BY sales DESC
