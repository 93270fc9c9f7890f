WITH lines AS (
  SELECT f.sales_key, f.date_key, f.product_key, f.store_key, f.customer_key,
         p.product_key IS NULL AS no_product, s.store_key IS NULL AS no_store,
         p.is_current AS product_current, s.is_current AS store_current,
         c.is_current AS customer_current,
         f.date_key BETWEEN 20200101 AND 20301231
           AND try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL AS in_calendar
  FROM ticket_facts f
  LEFT JOIN product_versions p ON p.product_key = f.product_key
  LEFT JOIN store_versions s ON s.store_key = f.store_key
  LEFT JOIN customer_versions c ON c.customer_key = f.customer_key
)
SELECT sales_key, 'date_outside_calendar' AS reason FROM lines WHERE NOT in_calendar
UNION ALL SELECT sales_key, 'unknown_product' FROM lines
  WHERE product_key = -1 OR no_product
UNION ALL SELECT sales_key, 'unknown_store' FROM lines
  WHERE store_key = -1 OR no_store
UNION ALL SELECT sales_key, 'closed_product' FROM lines WHERE product_current = false
UNION ALL SELECT sales_key, 'closed_store' FROM lines WHERE store_current = false
UNION ALL SELECT sales_key, 'closed_customer' FROM lines
  WHERE customer_key IS NOT NULL AND customer_current = false
ORDER BY 1, 2
