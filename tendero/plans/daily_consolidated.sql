WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT CAST(year(l.d) AS INT) AS year, CAST(month(l.d) AS INT) AS month,
       CAST(day(l.d) AS INT) AS day, l.d AS date, p.category, p.brand, s.region, s.city,
       s.store_name, count(DISTINCT l.ticket_id) AS tickets,
       CAST(sum(l.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(l.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(l.discount) AS DECIMAL(28,2)) AS discounts,
       CAST(sum(l.tax) AS DECIMAL(28,2)) AS taxes,
       CAST(sum(l.margin) AS DECIMAL(28,2)) AS margin,
       CAST(sum(l.total) AS DOUBLE) / count(l.total) AS avg_line
FROM lines l
JOIN product_versions p ON p.product_key = l.product_key AND p.is_current
JOIN store_versions s ON s.store_key = l.store_key AND s.is_current
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
