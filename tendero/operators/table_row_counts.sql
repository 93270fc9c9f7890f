SELECT 'product_versions' AS table_name, count(*) AS row_count FROM product_versions
UNION ALL SELECT 'customer_versions', count(*) FROM customer_versions
UNION ALL SELECT 'store_versions', count(*) FROM store_versions
UNION ALL SELECT 'employee_versions', count(*) FROM employee_versions
UNION ALL SELECT 'ticket_facts', count(*) FROM ticket_facts
UNION ALL SELECT 'calendar', count(*) FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
