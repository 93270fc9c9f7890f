WITH lines AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, s.region, s.city,
         p.category, p.subcategory, ticket_id, customer_key, quantity, total, margin
  FROM (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
        FROM ticket_facts
        WHERE date_key BETWEEN 20200101 AND 20301231
          AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL) l
  JOIN product_versions p ON p.product_key = l.product_key AND p.is_current
  JOIN store_versions s ON s.store_key = l.store_key AND s.is_current
)
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(region) = 0 THEN 'region' ELSE 'all' END AS place_level,
       CASE WHEN grouping(subcategory) = 0 THEN 'subcategory' WHEN grouping(category) = 0 THEN 'category'
            ELSE 'all' END AS product_level,
       year, month, region, city, category, subcategory,
       count(DISTINCT ticket_id) AS tickets, count(DISTINCT customer_key) AS customers,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS units, CAST(sum(total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(margin) AS DECIMAL(28,2)) AS margin
FROM lines
GROUP BY ROLLUP (year, month), ROLLUP (region, city), ROLLUP (category, subcategory)
