WITH staged AS (
  SELECT *, CAST(updated_at AS DATE) AS eff,
         row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, staging_id DESC) AS rn
  FROM employee_feed
  WHERE processed = false AND employee_id IS NOT NULL AND employee_number IS NOT NULL
    AND full_name IS NOT NULL AND updated_at IS NOT NULL
),
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY employee_key DESC) AS rn
                 FROM employee_versions WHERE is_current) WHERE rn = 1
),
acted AS (
  SELECT s.*, c.employee_key AS current_key, c.version AS current_version,
         CASE WHEN c.employee_key IS NULL THEN 'insert'
              WHEN s.full_name IS NOT DISTINCT FROM c.full_name AND s.job_title IS NOT DISTINCT FROM c.job_title
               AND s.department IS NOT DISTINCT FROM c.department AND s.store_id IS NOT DISTINCT FROM c.store_id
               AND s.status IS NOT DISTINCT FROM c.status THEN 'none'
              WHEN s.eff > c.valid_from THEN 'close'
              WHEN s.eff = c.valid_from THEN 'overwrite' ELSE 'ignore' END AS action
  FROM staged s LEFT JOIN current c USING (employee_id) WHERE s.rn = 1
)
SELECT d.employee_key, d.employee_id,
       CASE WHEN a.action = 'overwrite' THEN a.employee_number ELSE d.employee_number END AS employee_number,
       CASE WHEN a.action = 'overwrite' THEN a.full_name ELSE d.full_name END AS full_name,
       CASE WHEN a.action = 'overwrite' THEN a.job_title ELSE d.job_title END AS job_title,
       CASE WHEN a.action = 'overwrite' THEN a.department ELSE d.department END AS department,
       CASE WHEN a.action = 'overwrite' THEN a.store_id ELSE d.store_id END AS store_id,
       CASE WHEN a.action = 'overwrite' THEN a.hired_on ELSE d.hired_on END AS hired_on,
       CASE WHEN a.action = 'overwrite' THEN a.terminated_on ELSE d.terminated_on END AS terminated_on,
       CASE WHEN a.action = 'overwrite' THEN a.status ELSE d.status END AS status,
       d.valid_from, CASE WHEN a.action = 'close' THEN a.eff - 1 ELSE d.valid_to END AS valid_to,
       CASE WHEN a.action = 'close' THEN false ELSE d.is_current END AS is_current, d.version
FROM employee_versions d
LEFT JOIN (SELECT * FROM acted WHERE action IN ('close', 'overwrite')) a ON a.current_key = d.employee_key
UNION ALL
SELECT (SELECT max(employee_key) FROM employee_versions) + row_number() OVER (ORDER BY employee_id),
       employee_id, employee_number, full_name, job_title, department, store_id, hired_on, terminated_on,
       status, eff, NULL, true, CAST(CASE WHEN action = 'close' THEN current_version + 1 ELSE 1 END AS INT)
FROM acted WHERE action IN ('insert', 'close')
