WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       count(DISTINCT ticket_id) AS tickets, count(DISTINCT customer_key) AS customers,
       CAST(count(DISTINCT ticket_id) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0)
         AS frequency
FROM lines GROUP BY 1, 2 ORDER BY 1, 2
