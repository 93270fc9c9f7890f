WITH bought AS (
  SELECT DISTINCT f.ticket_id, p.product_id
  FROM ticket_facts f JOIN product_versions p ON p.product_key = f.product_key
  WHERE f.ticket_id IS NOT NULL AND f.product_key <> -1 AND p.product_id IS NOT NULL
),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM bought a JOIN bought b ON a.ticket_id = b.ticket_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, together, a.n AS tickets_a, b.n AS tickets_b,
       CAST(together AS DOUBLE) / a.n AS confidence_ab,
       CAST(together AS DOUBLE) / b.n AS confidence_ba,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT ticket_id) FROM bought)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
