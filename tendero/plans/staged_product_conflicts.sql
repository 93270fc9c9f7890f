WITH rows AS (
  SELECT *, upper(trim(sku)) AS key FROM product_feed WHERE processed = false AND sku IS NOT NULL
),
ranked AS (
  SELECT key, staging_id,
         row_number() OVER (PARTITION BY key ORDER BY updated_at DESC NULLS LAST,
                            staging_id DESC) AS rn
  FROM rows
)
SELECT r.key AS sku, count(*) AS staged_rows,
       count(DISTINCT struct_pack(n := name, p := sale_price, c := category, s := status))
         AS variants,
       any_value(k.staging_id) AS winner_staging_id
FROM rows r JOIN ranked k ON k.key = r.key AND k.rn = 1
GROUP BY r.key
HAVING count(DISTINCT struct_pack(n := name, p := sale_price, c := category, s := status)) > 1
ORDER BY 1
