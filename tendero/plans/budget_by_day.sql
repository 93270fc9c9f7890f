WITH level AS (
  SELECT store_id, date_trunc('month', CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS month,
         CASE WHEN product_key IS NULL AND category_key IS NULL THEN 1 WHEN product_key IS NULL THEN 2 ELSE 3 END AS level,
         sum(budget_sales) AS budget
  FROM budget_plans JOIN store_versions USING (store_key) GROUP BY ALL
),
budget AS (
  SELECT store_id, CAST(month AS DATE) AS month, CAST(arg_min(budget, level) * 100 AS HUGEINT) AS cents
  FROM level WHERE month IS NOT NULL GROUP BY ALL
),
sold AS (
  SELECT store_id, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, sum(total) AS total
  FROM ticket_facts JOIN store_versions USING (store_key) GROUP BY ALL
),
weekday AS (
  SELECT b.store_id, b.month, dayofweek(day) AS weekday, greatest(sum(total) * 100, 0) AS weight
  FROM budget b JOIN sold s ON s.store_id = b.store_id AND s.day < b.month GROUP BY ALL
),
days AS (
  SELECT store_id, month, cents, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS date
  FROM budget
),
weighted AS (
  SELECT d.*, CASE WHEN coalesce(max(weight) OVER m, 0) > 0 THEN coalesce(weight, 0) ELSE 1 END AS weight
  FROM days d LEFT JOIN weekday w ON w.store_id = d.store_id AND w.month = d.month AND w.weekday = dayofweek(date)
  WINDOW m AS (PARTITION BY d.store_id, d.month)
),
shared AS (
  SELECT *, abs(cents) * CAST(weight AS HUGEINT) AS part, CAST(sum(weight) OVER (PARTITION BY store_id, month) AS HUGEINT) AS whole
  FROM weighted
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, month ORDER BY part % whole DESC, date) AS place,
         abs(cents) - sum(part // whole) OVER (PARTITION BY store_id, month) AS left_over
  FROM shared
)
SELECT store_id, date,
       CAST(sign(cents) * (part // whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END) AS DECIMAL(28,2)) / 100 AS budget
FROM placed
