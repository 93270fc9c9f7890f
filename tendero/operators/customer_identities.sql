WITH RECURSIVE held AS (
  SELECT customer_id, unnest([
    'd' || nullif(regexp_replace(document_number, '[^0-9]', '', 'g'), ''),
    'e' || nullif(lower(trim(email)), ''),
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9
         THEN 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) END]) AS value
  FROM customer_contacts
),
link AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (value)
),
reach AS (
  SELECT DISTINCT customer_id AS start, customer_id AS id FROM customer_contacts
  UNION
  SELECT start, b FROM reach JOIN link ON id = a
)
SELECT start AS customer_id, min(id) AS person_id, count(*) AS ids_of_person FROM reach GROUP BY start
