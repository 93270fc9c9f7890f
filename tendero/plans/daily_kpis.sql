WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT d AS date, strftime(d, '%A') AS day_name,
       count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT customer_key) AS customers,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(total) AS DOUBLE) / nullif(count(DISTINCT ticket_id), 0) AS avg_ticket,
       CAST(sum(quantity) AS DOUBLE) / nullif(count(DISTINCT ticket_id), 0) AS units_per_ticket,
       CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(total) AS DOUBLE), 0) * 100 AS margin_pct
FROM lines
WHERE CAST(d AS TIMESTAMP) >= TIMESTAMP '2025-01-15 12:00:00' - INTERVAL 1 MONTH
GROUP BY d ORDER BY d
