WITH chained AS (
  SELECT customer_id, segment, valid_from,
         lag(segment) OVER w AS from_segment, row_number() OVER w AS position
  FROM customer_versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
)
SELECT CAST(year(valid_from) AS INT) AS year, from_segment, segment AS to_segment,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM chained WHERE position > 1 AND from_segment IS DISTINCT FROM segment
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
