WITH checked AS (
  SELECT *, CASE WHEN sold_at IS NULL THEN 'missing_date'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                 WHEN total IS NULL THEN 'missing_total' END AS reason
  FROM pos_feed WHERE processed = false
)
SELECT staging_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM checked
