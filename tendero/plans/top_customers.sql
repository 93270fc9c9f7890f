WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT c.customer_id, c.full_name, c.segment, c.city,
       count(DISTINCT l.ticket_id) AS tickets,
       CAST(sum(l.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(l.total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(l.total) AS DOUBLE) / count(l.total) AS avg_line,
       min(l.d) AS first_purchase, max(l.d) AS last_purchase
FROM lines l JOIN customer_versions c ON c.customer_key = l.customer_key AND c.is_current
GROUP BY 1, 2, 3, 4
ORDER BY sales DESC, customer_id NULLS FIRST, full_name NULLS FIRST, segment NULLS FIRST,
         city NULLS FIRST
LIMIT 20
