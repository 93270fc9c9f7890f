WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
),
actual AS (
  SELECT CAST(year(l.d) AS INT) AS year, CAST(month(l.d) AS INT) AS month,
         strftime(l.d, '%B') AS month_name, s.region, sum(l.total) AS actual
  FROM lines l JOIN store_versions s ON s.store_key = l.store_key AND s.is_current
  GROUP BY 1, 2, 3, 4
),
levels AS (
  SELECT store_key, date_key // 100 AS month_key,
         sum(budget_sales) FILTER (WHERE product_key IS NULL AND category_key IS NULL) AS all_b,
         count(*) FILTER (WHERE product_key IS NULL AND category_key IS NULL) AS all_n,
         sum(budget_sales) FILTER (WHERE product_key IS NULL AND category_key IS NOT NULL) AS cat_b,
         count(*) FILTER (WHERE product_key IS NULL AND category_key IS NOT NULL) AS cat_n,
         sum(budget_sales) FILTER (WHERE product_key IS NOT NULL) AS prod_b
  FROM budget_plans GROUP BY 1, 2
),
budget AS (
  SELECT CAST(month_key // 100 AS INT) AS year, CAST(month_key % 100 AS INT) AS month, s.region,
         sum(CASE WHEN all_n > 0 THEN all_b WHEN cat_n > 0 THEN cat_b ELSE prod_b END) AS budget
  FROM levels b JOIN store_versions s ON s.store_key = b.store_key AND s.is_current
  GROUP BY 1, 2, 3
)
SELECT a.year, a.month, a.month_name, a.region, CAST(a.actual AS DECIMAL(28,2)) AS actual,
       CAST(b.budget AS DECIMAL(28,2)) AS budget,
       CAST(a.actual - b.budget AS DECIMAL(28,2)) AS variance,
       CAST(a.actual - b.budget AS DOUBLE) * 100 / nullif(CAST(b.budget AS DOUBLE), 0)
         AS variance_pct
FROM actual a LEFT JOIN budget b USING (year, month, region)
ORDER BY 1, 2, 4
