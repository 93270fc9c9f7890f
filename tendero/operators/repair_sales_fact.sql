WITH product_span AS (
  SELECT k.product_key AS old, v.product_key AS new, v.valid_from, coalesce(v.valid_to, DATE '9999-12-31') AS valid_to
  FROM product_versions k JOIN product_versions v USING (product_id)
),
store_span AS (
  SELECT k.store_key AS old, v.store_key AS new, v.valid_from, coalesce(v.valid_to, DATE '9999-12-31') AS valid_to
  FROM store_versions k JOIN store_versions v USING (store_id)
),
customer_span AS (
  SELECT k.customer_key AS old, v.customer_key AS new, v.valid_from, coalesce(v.valid_to, DATE '9999-12-31') AS valid_to
  FROM customer_versions k JOIN customer_versions v USING (customer_id)
),
employee_span AS (
  SELECT k.employee_key AS old, v.employee_key AS new, v.valid_from, coalesce(v.valid_to, DATE '9999-12-31') AS valid_to
  FROM employee_versions k JOIN employee_versions v USING (employee_id)
),
dated AS (
  SELECT *, CASE WHEN date_key BETWEEN 10000101 AND 99991231
                 THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM ticket_facts
),
pointed AS (
  SELECT sales_key, date_key,
         coalesce((SELECT max(new) FROM product_span WHERE old = f.product_key AND f.day BETWEEN valid_from AND valid_to),
                  f.product_key) AS product_key,
         coalesce((SELECT max(new) FROM customer_span WHERE old = f.customer_key AND f.day BETWEEN valid_from AND valid_to),
                  f.customer_key) AS customer_key,
         coalesce((SELECT max(new) FROM store_span WHERE old = f.store_key AND f.day BETWEEN valid_from AND valid_to),
                  f.store_key) AS store_key,
         coalesce((SELECT max(new) FROM employee_span WHERE old = f.employee_key AND f.day BETWEEN valid_from AND valid_to),
                  f.employee_key) AS employee_key,
         ticket_id, line_number, quantity, unit_price, discount, tax, total, cost, margin, processed_at, batch_id, source
  FROM dated f
)
SELECT * FROM pointed
QUALIFY row_number() OVER (
  PARTITION BY date_key, product_key, customer_key, store_key, employee_key, ticket_id, line_number, quantity,
               unit_price, discount, tax, total, cost, margin, source
  ORDER BY sales_key NULLS FIRST, processed_at NULLS FIRST, batch_id NULLS FIRST) = 1
