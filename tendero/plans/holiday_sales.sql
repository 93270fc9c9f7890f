WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
),
named AS (
  SELECT *, year(d) AS y, CASE
      WHEN month(d) = 1 AND day(d) = 1 THEN 'Año Nuevo'
      WHEN month(d) = 5 AND day(d) = 1 THEN 'Día del Trabajo'
      WHEN month(d) = 12 AND day(d) = 6 THEN 'Independencia de Quito'
      WHEN month(d) = 12 AND day(d) = 25 THEN 'Navidad' END AS holiday_name
  FROM lines
),
ordinary AS (
  SELECT y, CAST(sum(total) AS DOUBLE) / count(DISTINCT d) AS ordinary_day_sales
  FROM named WHERE holiday_name IS NULL GROUP BY y
)
SELECT CAST(n.y AS INT) AS year, n.holiday_name,
       CAST(sum(n.total) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT n.ticket_id) AS tickets,
       any_value(o.ordinary_day_sales) AS ordinary_day_sales,
       CAST(sum(n.total) AS DOUBLE) / nullif(any_value(o.ordinary_day_sales), 0) AS ratio
FROM named n LEFT JOIN ordinary o USING (y)
WHERE n.holiday_name IS NOT NULL
GROUP BY n.y, n.holiday_name ORDER BY 1, 2
