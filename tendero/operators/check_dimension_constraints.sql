WITH rules AS (
  SELECT 'product_versions' AS table_name, 'duplicate_key' AS rule,
         CAST(product_key AS VARCHAR) AS key_value, count(*) AS rows
  FROM product_versions GROUP BY 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'product_versions', 'null_required', CAST(product_key AS VARCHAR), count(*)
  FROM product_versions
  WHERE product_id IS NULL OR sku IS NULL OR name IS NULL OR category IS NULL
     OR valid_from IS NULL GROUP BY 3
  UNION ALL
  SELECT 'product_versions', 'too_long', CAST(product_key AS VARCHAR), count(*)
  FROM product_versions WHERE length(sku) > 50 OR length(name) > 200 GROUP BY 3
  UNION ALL
  SELECT 'product_versions', 'several_current', sku, count(*)
  FROM product_versions WHERE is_current GROUP BY sku HAVING count(*) > 1
  UNION ALL
  SELECT 'customer_versions', 'duplicate_key', CAST(customer_key AS VARCHAR), count(*)
  FROM customer_versions GROUP BY 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'customer_versions', 'null_required', CAST(customer_key AS VARCHAR), count(*)
  FROM customer_versions WHERE customer_id IS NULL OR full_name IS NULL OR valid_from IS NULL
  GROUP BY 3
  UNION ALL
  SELECT 'customer_versions', 'too_long', CAST(customer_key AS VARCHAR), count(*)
  FROM customer_versions WHERE length(full_name) > 200 GROUP BY 3
  UNION ALL
  SELECT 'store_versions', 'duplicate_key', CAST(store_key AS VARCHAR), count(*)
  FROM store_versions GROUP BY 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'store_versions', 'null_required', CAST(store_key AS VARCHAR), count(*)
  FROM store_versions
  WHERE store_id IS NULL OR store_code IS NULL OR store_name IS NULL OR city IS NULL
     OR province IS NULL OR region IS NULL OR valid_from IS NULL GROUP BY 3
  UNION ALL
  SELECT 'store_versions', 'too_long', CAST(store_key AS VARCHAR), count(*)
  FROM store_versions WHERE length(store_code) > 20 GROUP BY 3
  UNION ALL
  SELECT 'store_versions', 'several_current', store_code, count(*)
  FROM store_versions WHERE is_current GROUP BY store_code HAVING count(*) > 1
  UNION ALL
  SELECT 'employee_versions', 'duplicate_key', CAST(employee_key AS VARCHAR), count(*)
  FROM employee_versions GROUP BY 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'employee_versions', 'null_required', CAST(employee_key AS VARCHAR), count(*)
  FROM employee_versions
  WHERE employee_id IS NULL OR employee_number IS NULL OR full_name IS NULL
     OR valid_from IS NULL GROUP BY 3
  UNION ALL
  SELECT 'employee_versions', 'too_long', CAST(employee_key AS VARCHAR), count(*)
  FROM employee_versions WHERE length(full_name) > 200 GROUP BY 3
)
SELECT * FROM rules ORDER BY 1, 2, 3
