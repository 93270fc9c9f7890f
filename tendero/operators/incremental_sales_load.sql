WITH checked AS (
  SELECT *, CASE WHEN sold_at IS NULL THEN 'missing_date'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                 WHEN total IS NULL THEN 'missing_total' END AS reason
  FROM pos_feed WHERE processed = false
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
products AS (SELECT product_id, max(product_key) AS product_key FROM product_versions
             WHERE is_current AND product_id IS NOT NULL GROUP BY 1),
stores AS (SELECT store_id, max(store_key) AS store_key FROM store_versions
           WHERE is_current AND store_id IS NOT NULL GROUP BY 1),
customers AS (SELECT customer_id, max(customer_key) AS customer_key FROM customer_versions
              WHERE is_current AND customer_id IS NOT NULL GROUP BY 1),
employees AS (SELECT employee_id, max(employee_key) AS employee_key FROM employee_versions
              WHERE is_current AND employee_id IS NOT NULL GROUP BY 1),
resolved AS (
  SELECT v.*, CAST(strftime(v.sold_at, '%Y%m%d') AS INT) AS date_key,
         coalesce(p.product_key, -1) AS product_key, coalesce(s.store_key, -1) AS store_key,
         c.customer_key, e.employee_key
  FROM valid v
  LEFT JOIN products p ON p.product_id = v.product_id
  LEFT JOIN stores s ON s.store_id = v.store_id
  LEFT JOIN customers c ON c.customer_id = v.customer_id
  LEFT JOIN employees e ON e.employee_id = v.employee_id
)
SELECT staging_id AS sales_key, date_key, CAST(product_key AS BIGINT) AS product_key,
       customer_key, CAST(store_key AS BIGINT) AS store_key, employee_key, ticket_id,
       line_number, quantity, unit_price, discount, tax, total,
       CAST(round(unit_price * quantity * 0.7, 2) AS DECIMAL(18,2)) AS cost,
       CAST(round((unit_price - unit_price * 0.7) * quantity, 2) AS DECIMAL(18,2)) AS margin,
       TIMESTAMP '2025-01-15 12:00:00' AS processed_at, 'ETL_20250115_120000' AS batch_id,
       source
FROM resolved
