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
),
acted AS (
  SELECT *, CAST(updated_at AS DATE) AS eff,
         CASE WHEN change = 'new' THEN 'insert' WHEN change = 'unchanged' THEN 'none'
              WHEN CAST(updated_at AS DATE) > current_from THEN 'close'
              WHEN CAST(updated_at AS DATE) = current_from THEN 'overwrite'
              ELSE 'ignore' END AS action
  FROM labelled
),
kept AS (
  SELECT d.product_key, CASE WHEN a.action = 'overwrite' THEN a.product_id ELSE d.product_id END AS product_id,
         d.sku,
         CASE WHEN a.action = 'overwrite' THEN a.name ELSE d.name END AS name,
         CASE WHEN a.action = 'overwrite' THEN a.category ELSE d.category END AS category,
         CASE WHEN a.action = 'overwrite' THEN a.subcategory ELSE d.subcategory END AS subcategory,
         CASE WHEN a.action = 'overwrite' THEN a.brand ELSE d.brand END AS brand,
         CASE WHEN a.action = 'overwrite' THEN a.sale_price ELSE d.sale_price END AS sale_price,
         CASE WHEN a.action = 'overwrite' THEN a.cost_price ELSE d.cost_price END AS cost_price,
         CASE WHEN a.action = 'overwrite' THEN a.margin ELSE d.list_margin_pct END AS list_margin_pct,
         CASE WHEN a.action = 'overwrite' THEN a.status ELSE d.status END AS status,
         d.valid_from,
         CASE WHEN a.action = 'close' THEN a.eff - 1 ELSE d.valid_to END AS valid_to,
         CASE WHEN a.action = 'close' THEN false ELSE d.is_current END AS is_current,
         d.version
  FROM product_versions d
  LEFT JOIN (SELECT *, CAST(CASE WHEN abs(round((sale_price - coalesce(cost_price, 0)) * 100
                                                 / nullif(sale_price, 0), 2)) <= 999.99
                                 THEN round((sale_price - coalesce(cost_price, 0)) * 100
                                            / nullif(sale_price, 0), 2) END
                            AS DECIMAL(5,2)) AS margin
             FROM acted WHERE action IN ('close', 'overwrite')) a ON a.current_key = d.product_key
),
added AS (
  SELECT (SELECT max(product_key) FROM product_versions) + row_number() OVER (ORDER BY key)
           AS product_key,
         product_id, key AS sku, name, category, subcategory, brand, sale_price, cost_price,
         CAST(CASE WHEN abs(round((sale_price - coalesce(cost_price, 0)) / nullif(sale_price, 0)
                                  * 100, 2)) <= 999.99
                   THEN round((sale_price - coalesce(cost_price, 0)) / nullif(sale_price, 0)
                              * 100, 2) END AS DECIMAL(5,2)) AS list_margin_pct,
         status, eff AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current,
         CAST(CASE WHEN action = 'close' THEN current_version + 1 ELSE 1 END AS INT) AS version
  FROM acted WHERE action IN ('insert', 'close')
)
SELECT * FROM kept UNION ALL SELECT * FROM added
