WITH staged AS (
  SELECT *, upper(trim(store_code)) AS w_key FROM store_feed WHERE processed = false AND store_code IS NOT NULL
),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY w_key ORDER BY staging_id DESC) AS rn
                 FROM staged) WHERE rn = 1
),
current AS (
  SELECT * FROM (SELECT *, upper(trim(store_code)) AS w_key,
                        row_number() OVER (PARTITION BY upper(trim(store_code)) ORDER BY store_key DESC) AS rn
                 FROM store_versions WHERE is_current) WHERE rn = 1
),
acted AS (
  SELECT w.*, c.store_key AS current_key, c.version AS current_version,
         CASE WHEN c.store_key IS NULL THEN 'insert'
              WHEN w.store_name IS NOT DISTINCT FROM c.store_name AND w.status IS NOT DISTINCT FROM c.status THEN 'none'
              WHEN c.valid_from < DATE '2025-01-15' THEN 'close'
              WHEN c.valid_from = DATE '2025-01-15' THEN 'overwrite'
              ELSE 'ignore' END AS action
  FROM winners w LEFT JOIN current c USING (w_key)
),
kept AS (
  SELECT d.store_key, CASE WHEN a.action = 'overwrite' THEN a.store_id ELSE d.store_id END AS store_id, d.store_code, CASE WHEN a.action = 'overwrite' THEN a.store_name ELSE d.store_name END AS store_name, CASE WHEN a.action = 'overwrite' THEN a.store_type ELSE d.store_type END AS store_type, CASE WHEN a.action = 'overwrite' THEN a.city ELSE d.city END AS city, CASE WHEN a.action = 'overwrite' THEN a.province ELSE d.province END AS province, CASE WHEN a.action = 'overwrite' THEN a.region ELSE d.region END AS region, d.country, CASE WHEN a.action = 'overwrite' THEN a.status ELSE d.status END AS status, d.valid_from, CASE WHEN a.action = 'close' THEN DATE '2025-01-14' ELSE d.valid_to END AS valid_to, CASE WHEN a.action = 'close' THEN false ELSE d.is_current END AS is_current, d.version
  FROM store_versions d
  LEFT JOIN (SELECT * FROM acted WHERE action IN ('close', 'overwrite')) a
    ON a.current_key = d.store_key
),
added AS (
  SELECT (SELECT max(store_key) FROM store_versions) + row_number() OVER (ORDER BY w_key) AS store_key, store_id, w_key AS store_code, store_name, store_type, city, province, region, 'Ecuador' AS country, status, DATE '2025-01-15' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current, CAST(CASE WHEN action = 'close' THEN current_version + 1 ELSE 1 END AS INT) AS version
  FROM acted WHERE action IN ('insert', 'close')
)
SELECT * FROM kept UNION ALL SELECT * FROM added
