WITH checked AS (
  SELECT *, CASE WHEN sold_at IS NULL THEN 'missing_date'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                 WHEN total IS NULL THEN 'missing_total' END AS reason
  FROM pos_feed WHERE processed = false
)
SELECT staging_id,
       CAST(round(unit_price * quantity * 0.7, 2) AS DECIMAL(18,2)) AS cost,
       CAST(round((unit_price - unit_price * 0.7) * quantity, 2) AS DECIMAL(18,2)) AS margin,
       discount, tax, total
FROM checked WHERE reason IS NULL
