WITH chained AS (
  SELECT inventory_key, opening_stock, closing_stock,
         CAST(coalesce(opening_stock, 0) AS BIGINT) + coalesce(receipts, 0) - coalesce(issues, 0)
           - coalesce(sold, 0) + coalesce(returns, 0) + coalesce(adjustments, 0)
           - coalesce(shrinkage, 0) AS computed,
         lag(closing_stock) OVER w AS previous_closing, lag(date_key) OVER w AS previous_key,
         date_key
  FROM stock_snapshots
  WINDOW w AS (PARTITION BY product_key, store_key ORDER BY date_key, inventory_key)
)
SELECT inventory_key, 'unbalanced' AS rule, computed AS expected
FROM chained WHERE closing_stock <> computed
UNION ALL
SELECT inventory_key, 'chain_break', CAST(previous_closing AS BIGINT)
FROM chained WHERE previous_key IS NOT NULL AND previous_closing <> opening_stock
UNION ALL
SELECT inventory_key, 'missing_day', CAST(previous_closing AS BIGINT)
FROM chained WHERE previous_key IS NOT NULL
  AND CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)
      - CAST(try_strptime(CAST(previous_key AS VARCHAR), '%Y%m%d') AS DATE) > 1
ORDER BY 1, 2
