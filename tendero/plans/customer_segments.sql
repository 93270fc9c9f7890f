SELECT c.segment, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.ticket_id) AS tickets,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(f.total) AS DOUBLE) / count(f.total) AS avg_line,
       CAST(sum(f.total) AS DOUBLE) / nullif(count(DISTINCT f.customer_key), 0) AS sales_per_customer
FROM ticket_facts f JOIN customer_versions c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY 1 ORDER BY sales DESC
