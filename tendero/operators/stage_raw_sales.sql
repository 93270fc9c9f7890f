SELECT staging_id, sold_at, sale_time, ticket_id, line_number, product_id, sku, quantity, unit_price,
       discount, tax, total, customer_id, store_id, employee_id, cashier_id, source,
       coalesce(loaded_at, TIMESTAMP '2025-01-15 12:00:00') AS loaded_at,
       coalesce(processed, false) AS processed, errors, coalesce(batch_id, 'STG_20250115_12') AS batch_id
FROM pos_feed
