WITH upto AS (SELECT * FROM stock_snapshots WHERE date_key <= 20241231),
latest AS (
  SELECT product_key, store_key, closing_stock,
         row_number() OVER (PARTITION BY product_key, store_key
                            ORDER BY date_key DESC, inventory_key DESC) AS rn
  FROM upto
),
sold AS (
  SELECT product_key, store_key,
         CAST(coalesce(sum(sold) FILTER (WHERE date_key >= 20241202), 0) AS BIGINT) AS sold
  FROM upto GROUP BY 1, 2
)
SELECT l.product_key, l.store_key, l.closing_stock AS stock, s.sold,
       CAST(l.closing_stock AS DOUBLE) / nullif(CAST(s.sold AS DOUBLE) / 30, 0) AS days
FROM latest l JOIN sold s USING (product_key, store_key) WHERE l.rn = 1 ORDER BY 1, 2
