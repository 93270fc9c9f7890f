WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
),
active AS (
  SELECT c.customer_id, CAST(strftime(l.d, '%Y%m') AS INT) AS activity_month, l.total
  FROM lines l JOIN customer_versions c ON c.customer_key = l.customer_key
),
cohorts AS (SELECT customer_id, min(activity_month) AS cohort_month FROM active GROUP BY 1)
SELECT k.cohort_month, a.activity_month, count(DISTINCT a.customer_id) AS customers,
       CAST(sum(a.total) AS DECIMAL(28,2)) AS sales
FROM active a JOIN cohorts k USING (customer_id)
GROUP BY 1, 2 ORDER BY 1, 2
