WITH versions AS (
  SELECT 'product_versions' AS table_name, CAST(sku AS VARCHAR) AS business_key, valid_from, valid_to,
         is_current, version,
         lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from, product_key) AS next_from,
         row_number() OVER (PARTITION BY sku ORDER BY valid_from, product_key) AS position
  FROM product_versions WHERE product_key <> -1
  UNION ALL
  SELECT 'store_versions' AS table_name, CAST(store_code AS VARCHAR) AS business_key, valid_from, valid_to,
         is_current, version,
         lead(valid_from) OVER (PARTITION BY store_code ORDER BY valid_from, store_key) AS next_from,
         row_number() OVER (PARTITION BY store_code ORDER BY valid_from, store_key) AS position
  FROM store_versions WHERE store_key <> -1
  UNION ALL
  SELECT 'customer_versions' AS table_name, CAST(customer_id AS VARCHAR) AS business_key, valid_from, valid_to,
         is_current, version,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS next_from,
         row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS position
  FROM customer_versions WHERE customer_key <> -1
  UNION ALL
  SELECT 'employee_versions' AS table_name, CAST(employee_id AS VARCHAR) AS business_key, valid_from, valid_to,
         is_current, version,
         lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from, employee_key) AS next_from,
         row_number() OVER (PARTITION BY employee_id ORDER BY valid_from, employee_key) AS position
  FROM employee_versions WHERE employee_key <> -1
),
per_key AS (
  SELECT table_name, business_key,
         count(*) FILTER (WHERE is_current) AS current_rows,
         bool_or(next_from IS NOT NULL AND valid_to IS NOT NULL
                 AND valid_to + 1 <> next_from) AS gap,
         bool_or((next_from IS NOT NULL AND valid_to IS NULL)
                 OR (next_from IS NULL AND valid_to IS NOT NULL AND is_current)) AS open_not_last,
         bool_or(version IS DISTINCT FROM position) AS bad_version
  FROM versions GROUP BY 1, 2
)
SELECT table_name, business_key, 'no_current' AS rule FROM per_key WHERE current_rows = 0
UNION ALL SELECT table_name, business_key, 'several_current' FROM per_key WHERE current_rows > 1
UNION ALL SELECT table_name, business_key, 'gap_or_overlap' FROM per_key WHERE gap
UNION ALL SELECT table_name, business_key, 'open_not_last' FROM per_key WHERE open_not_last
UNION ALL SELECT table_name, business_key, 'version_order' FROM per_key WHERE bad_version
ORDER BY 1, 2, 3
