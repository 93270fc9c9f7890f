WITH latest AS (
  SELECT product_id, store_id, arg_max({c: counted, s: safety_stock, m: max_stock}, (week_start, demand_id)) AS s
  FROM weekly_demand WHERE counted IS NOT NULL GROUP BY ALL
),
need AS (
  SELECT product_id, store_id, units, sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, store_id) AS upto
  FROM (SELECT product_id, store_id, s.m - s.c AS units FROM latest WHERE s.c < s.s AND s.m > s.c)
),
offer AS (
  SELECT product_id, store_id, units, sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, store_id) AS upto
  FROM (SELECT product_id, store_id, s.c - s.m AS units FROM latest WHERE s.c > s.m)
),
given AS (
  SELECT n.product_id, n.store_id AS to_store_id, o.store_id AS from_store_id,
         least(n.upto, o.upto) - greatest(n.upto - n.units, o.upto - o.units) AS units
  FROM need n JOIN offer o ON n.product_id = o.product_id AND n.upto - n.units < o.upto AND o.upto - o.units < n.upto
)
SELECT product_id, to_store_id, from_store_id, CAST(units AS BIGINT) AS units FROM given
UNION ALL
SELECT n.product_id, n.store_id, NULL, CAST(n.units - coalesce(sum(g.units), 0) AS BIGINT)
FROM need n LEFT JOIN given g ON g.product_id = n.product_id AND g.to_store_id = n.store_id
GROUP BY n.product_id, n.store_id, n.units HAVING n.units > coalesce(sum(g.units), 0)
