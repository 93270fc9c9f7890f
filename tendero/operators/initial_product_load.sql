WITH staged AS (SELECT *, upper(trim(sku)) AS key FROM product_feed WHERE sku IS NOT NULL),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated_at DESC NULLS LAST,
                                              staging_id DESC) AS rn FROM staged) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY key) AS product_key,
       row_number() OVER (ORDER BY key) AS product_id, key AS sku, name,
       'Producto de ejemplo de la categoría ' || category AS description,
       category, subcategory, brand, sale_price,
       CAST(round(sale_price * 0.7, 2) AS DECIMAL(10,2)) AS cost_price,
       CAST(30.00 AS DECIMAL(5,2)) AS list_margin_pct, 'Activo' AS status,
       DATE '2021-06-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current,
       1 AS version
FROM winners
