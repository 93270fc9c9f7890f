WITH staged AS (
  SELECT *, upper(trim(sku)) AS key FROM product_feed WHERE processed = false AND sku IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated_at DESC NULLS LAST,
                                              staging_id DESC) AS rn FROM staged) WHERE rn = 1
)
SELECT d.product_key, d.sku, coalesce(l.brand, d.brand) AS brand,
       coalesce(l.supplier, d.supplier) AS supplier
FROM product_versions d LEFT JOIN latest l ON l.key = upper(trim(d.sku))
ORDER BY 1
