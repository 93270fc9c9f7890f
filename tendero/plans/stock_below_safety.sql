WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY product_key, store_key
                               ORDER BY date_key DESC, inventory_key DESC) AS rn
  FROM stock_snapshots
)
SELECT product_key, store_key, date_key, closing_stock, safety_stock,
       safety_stock - closing_stock AS shortfall
FROM latest WHERE rn = 1 AND closing_stock < safety_stock ORDER BY 1, 2
