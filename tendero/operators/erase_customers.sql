WITH asked AS (
  SELECT customer_id, nullif(regexp_replace(document_number, '[^0-9]', '', 'g'), '') AS document
  FROM erasure_requests WHERE status = 'PENDIENTE'
),
erased AS (
  SELECT customer_id FROM asked WHERE customer_id IS NOT NULL
  UNION
  SELECT c.customer_id FROM customer_versions c JOIN asked a
    ON nullif(regexp_replace(c.document_number, '[^0-9]', '', 'g'), '') = a.document
)
SELECT customer_key, c.customer_id, CASE WHEN e.customer_id IS NULL THEN document_number END AS document_number,
       CASE WHEN e.customer_id IS NULL THEN full_name ELSE 'ELIMINADO' END AS full_name,
       CASE WHEN e.customer_id IS NULL THEN first_name END AS first_name,
       CASE WHEN e.customer_id IS NULL THEN middle_name END AS middle_name,
       CASE WHEN e.customer_id IS NULL THEN first_surname END AS first_surname,
       CASE WHEN e.customer_id IS NULL THEN second_surname END AS second_surname,
       CASE WHEN e.customer_id IS NULL THEN email END AS email,
       CASE WHEN e.customer_id IS NULL THEN phone END AS phone,
       CASE WHEN e.customer_id IS NULL THEN birth_date END AS birth_date,
       segment, city, valid_from, valid_to, is_current, version
FROM customer_versions c LEFT JOIN erased e ON e.customer_id = c.customer_id
