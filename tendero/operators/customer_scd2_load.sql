WITH staged AS (
  SELECT *, customer_id AS w_key FROM customer_feed WHERE processed = false AND customer_id IS NOT NULL
),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY w_key ORDER BY staging_id DESC) AS rn
                 FROM staged) WHERE rn = 1
),
current AS (
  SELECT * FROM (SELECT *, customer_id AS w_key,
                        row_number() OVER (PARTITION BY customer_id ORDER BY customer_key DESC) AS rn
                 FROM customer_versions WHERE is_current) WHERE rn = 1
),
acted AS (
  SELECT w.*, c.customer_key AS current_key, c.version AS current_version,
         CASE WHEN c.customer_key IS NULL THEN 'insert'
              WHEN w.full_name IS NOT DISTINCT FROM c.full_name AND w.email IS NOT DISTINCT FROM c.email AND w.segment IS NOT DISTINCT FROM c.segment THEN 'none'
              WHEN c.valid_from < DATE '2025-01-15' THEN 'close'
              WHEN c.valid_from = DATE '2025-01-15' THEN 'overwrite'
              ELSE 'ignore' END AS action
  FROM winners w LEFT JOIN current c USING (w_key)
),
kept AS (
  SELECT d.customer_key, d.customer_id, CASE WHEN a.action = 'overwrite' THEN a.full_name ELSE d.full_name END AS full_name, CASE WHEN a.action = 'overwrite' THEN a.email ELSE d.email END AS email, CASE WHEN a.action = 'overwrite' THEN a.segment ELSE d.segment END AS segment, CASE WHEN a.action = 'overwrite' THEN a.city ELSE d.city END AS city, d.valid_from, CASE WHEN a.action = 'close' THEN DATE '2025-01-14' ELSE d.valid_to END AS valid_to, CASE WHEN a.action = 'close' THEN false ELSE d.is_current END AS is_current, d.version
  FROM customer_versions d
  LEFT JOIN (SELECT * FROM acted WHERE action IN ('close', 'overwrite')) a
    ON a.current_key = d.customer_key
),
added AS (
  SELECT (SELECT max(customer_key) FROM customer_versions) + row_number() OVER (ORDER BY w_key) AS customer_key, w_key AS customer_id, full_name, email, segment, city, DATE '2025-01-15' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current, CAST(CASE WHEN action = 'close' THEN current_version + 1 ELSE 1 END AS INT) AS version
  FROM acted WHERE action IN ('insert', 'close')
)
SELECT * FROM kept UNION ALL SELECT * FROM added
