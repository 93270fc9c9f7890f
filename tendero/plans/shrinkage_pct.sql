SELECT store_key, CAST(date_key // 100 AS INT) AS month_key,
       CAST(sum(shrinkage) AS BIGINT) AS shrinkage, CAST(sum(opening_stock) AS BIGINT) AS opening,
       CAST(sum(shrinkage) AS DOUBLE) * 100 / nullif(CAST(sum(opening_stock) AS DOUBLE), 0)
         AS shrinkage_pct
FROM stock_snapshots GROUP BY 1, 2 ORDER BY 1, 2
