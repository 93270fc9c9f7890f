SELECT batch_id, store_id, count(*) AS rows, min(loaded_at) AS oldest_loaded_at,
       max(loaded_at) AS newest_loaded_at, min(sold_at) AS oldest_sold_at
FROM pos_feed WHERE processed = false GROUP BY 1, 2 ORDER BY 1, 2
