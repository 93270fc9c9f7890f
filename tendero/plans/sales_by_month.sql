WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       strftime(d, '%B') AS month_name,
       count(DISTINCT ticket_id) AS tickets,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(discount) AS DECIMAL(28,2)) AS discounts,
       CAST(sum(margin) AS DECIMAL(28,2)) AS margin,
       CAST(sum(total) AS DOUBLE) / count(total) AS avg_line
FROM lines GROUP BY 1, 2, 3 ORDER BY 1, 2
