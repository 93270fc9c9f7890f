SELECT b.store_key, CAST(b.date_key // 100 AS INT) AS month_key, count(*) AS budget_rows,
       CAST(sum(b.budget_sales) AS DECIMAL(28,2)) AS budget_sales
FROM budget_plans b
WHERE NOT EXISTS (SELECT 1 FROM ticket_facts f
                  WHERE f.store_key = b.store_key AND f.date_key // 100 = b.date_key // 100)
GROUP BY 1, 2 ORDER BY 1, 2
