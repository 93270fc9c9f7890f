WITH rows AS (
  SELECT product_id, store_id, inventory_key, closing_stock, greatest(coalesce(receipts, 0), 0) AS received,
         CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM stock_snapshots JOIN product_versions USING (product_key) JOIN store_versions USING (store_key)
),
on_hand AS (
  SELECT product_id, store_id, arg_max(closing_stock, (day, inventory_key)) AS stock, max(day) AS latest
  FROM rows WHERE day IS NOT NULL GROUP BY ALL
),
receipt AS (  -- running totals from the latest day backwards
  SELECT *, sum(received) OVER (PARTITION BY product_id, store_id ORDER BY day DESC) AS upto
  FROM (SELECT product_id, store_id, day, sum(received) AS received FROM rows WHERE day IS NOT NULL GROUP BY ALL)
)
SELECT product_id, store_id, day AS received_on,
       CAST(least(upto, stock) - (upto - received) AS BIGINT) AS units, CAST(latest - day AS INTEGER) AS age_days
FROM receipt JOIN on_hand USING (product_id, store_id)
WHERE least(upto, stock) > upto - received
UNION ALL
SELECT product_id, store_id, NULL, CAST(stock - total AS BIGINT), NULL
FROM on_hand JOIN (SELECT product_id, store_id, sum(received) AS total FROM receipt GROUP BY ALL) USING (product_id, store_id)
WHERE stock > total
