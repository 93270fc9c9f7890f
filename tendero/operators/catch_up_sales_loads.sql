WITH judged AS (
  SELECT CAST(coalesce(loaded_at, TIMESTAMP '2025-01-15 12:00:00') AS DATE) AS landing_date, total,
         coalesce(processed, false) = false AS waiting,
         coalesce(sold_at IS NOT NULL AND quantity > 0 AND unit_price > 0 AND total IS NOT NULL, false) AS valid
  FROM pos_feed
),
landing AS (
  SELECT landing_date, count(*) AS landed, count(*) FILTER (waiting AND valid) AS loaded,
         count(*) FILTER (waiting AND NOT valid) AS rejected,
         coalesce(sum(total) FILTER (waiting AND valid), 0) AS sales
  FROM judged GROUP BY landing_date
)
SELECT landing_date, landed, loaded, rejected,
       CAST((SELECT count(*) FROM ticket_facts) + sum(loaded) OVER (ORDER BY landing_date) AS BIGINT) AS fact_lines,
       CAST((SELECT sum(total) FROM ticket_facts) + sum(sales) OVER (ORDER BY landing_date)
            AS DECIMAL(28,2)) AS fact_sales
FROM landing
