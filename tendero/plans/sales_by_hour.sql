SELECT store_id, CAST(hour(sold_at) AS INT) AS hour, count(*) AS lines,
       count(DISTINCT ticket_id) AS tickets, CAST(sum(total) AS DECIMAL(28,2)) AS sales
FROM pos_feed
WHERE sold_at IS NOT NULL AND quantity > 0 AND unit_price > 0 AND total IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
