WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT CAST(year(d) AS INT) AS year, CAST(weekofyear(d) AS INT) AS iso_week,
       count(DISTINCT ticket_id) AS tickets,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(total) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT d) AS days
FROM lines GROUP BY 1, 2 ORDER BY 1, 2
