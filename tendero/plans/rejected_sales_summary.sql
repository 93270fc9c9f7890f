WITH checked AS (
  SELECT *, CASE WHEN sold_at IS NULL THEN 'missing_date'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                 WHEN total IS NULL THEN 'missing_total' END AS reason
  FROM pos_feed WHERE processed = false
)
SELECT batch_id, reason, count(*) AS rows, count(DISTINCT ticket_id) AS tickets,
       CAST(sum(total) AS DECIMAL(28,2)) AS lost_total
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
