WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
),
months AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
         CAST(sum(total) AS DECIMAL(28,2)) AS sales, count(DISTINCT ticket_id) AS tickets,
         CAST(sum(margin) AS DECIMAL(28,2)) AS margin
  FROM lines GROUP BY 1, 2
),
chained AS (
  SELECT *, lag(sales) OVER (ORDER BY year, month) AS previous_sales FROM months
)
SELECT year, month, sales, tickets, margin, previous_sales,
       CAST(sales - previous_sales AS DECIMAL(28,2)) AS change,
       CAST(sales - previous_sales AS DOUBLE) * 100 / nullif(CAST(previous_sales AS DOUBLE), 0)
         AS change_pct
FROM chained ORDER BY year, month DESC
