WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT CAST(year(l.d) AS INT) AS year, CAST(month(l.d) AS INT) AS month,
       CAST(quarter(l.d) AS INT) AS quarter, s.region, p.category,
       CAST(sum(l.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(l.quantity) AS DECIMAL(28,4)) AS units,
       count(DISTINCT l.ticket_id) AS tickets, count(DISTINCT l.customer_key) AS customers,
       CAST(sum(l.total) AS DOUBLE) / nullif(count(DISTINCT l.ticket_id), 0) AS avg_ticket,
       CAST(sum(l.total) AS DOUBLE) / nullif(CAST(sum(l.quantity) AS DOUBLE), 0) AS price_per_unit,
       CAST(sum(l.margin) AS DOUBLE) / nullif(CAST(sum(l.total) AS DOUBLE), 0) * 100 AS margin_pct,
       CAST(sum(l.margin) AS DECIMAL(28,2)) AS margin
FROM lines l
JOIN product_versions p ON p.product_key = l.product_key AND p.is_current
JOIN store_versions s ON s.store_key = l.store_key AND s.is_current
GROUP BY 1, 2, 3, 4, 5
