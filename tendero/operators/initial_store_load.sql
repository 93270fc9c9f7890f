WITH staged AS (SELECT *, upper(trim(store_code)) AS key FROM store_feed
                WHERE store_code IS NOT NULL),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY staging_id DESC) AS rn
                 FROM staged) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY key) AS store_key, row_number() OVER (ORDER BY key) AS store_id,
       key AS store_code, store_name, store_type, city, province, region,
       'Ecuador' AS country, 'Activa' AS status, DATE '2021-06-01' AS valid_from,
       CAST(NULL AS DATE) AS valid_to, true AS is_current, 1 AS version
FROM winners
