WITH staged AS (
  SELECT *, upper(trim(sku)) AS key FROM product_feed
  WHERE processed = false AND sku IS NOT NULL AND updated_at IS NOT NULL
),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated_at DESC,
                                              staging_id DESC) AS rn FROM staged) WHERE rn = 1
),
current AS (
  SELECT * FROM (SELECT *, upper(trim(sku)) AS key,
                        row_number() OVER (PARTITION BY upper(trim(sku))
                                           ORDER BY product_key DESC) AS rn
                 FROM product_versions WHERE is_current) WHERE rn = 1
),
labelled AS (
  SELECT w.*, c.product_key AS current_key, c.valid_from AS current_from,
         c.version AS current_version,
         CASE WHEN c.product_key IS NULL THEN 'new'
              WHEN w.name IS NOT DISTINCT FROM c.name AND w.sale_price IS NOT DISTINCT FROM c.sale_price
               AND w.category IS NOT DISTINCT FROM c.category
               AND w.status IS NOT DISTINCT FROM c.status THEN 'unchanged'
              ELSE 'changed' END AS change
  FROM winners w LEFT JOIN current c USING (key)
)
SELECT key AS sku, change, staging_id, current_key FROM labelled ORDER BY 1
