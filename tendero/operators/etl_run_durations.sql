WITH folded AS (
WITH events AS (
  SELECT run_id, process, status, event_at, error_message, rows_processed, rows_inserted,
         rows_updated, batch_id, user_name, host_name, min(event_id) AS event_id
  FROM run_events GROUP BY ALL
),
opening AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) AS rn
                 FROM events WHERE status = 'INICIO') WHERE rn = 1
),
closing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                              ORDER BY event_at DESC, event_id DESC) AS rn
                 FROM events WHERE status <> 'INICIO') WHERE rn = 1
),
runs AS (SELECT DISTINCT run_id FROM events)
SELECT r.run_id, o.process, coalesce(c.status, 'INICIO') AS status, o.event_at AS started_at,
       c.event_at AS ended_at,
       CAST(trunc((epoch_us(c.event_at) - epoch_us(o.event_at)) / 1000000) AS BIGINT)
         AS duration_seconds,
       c.error_message, c.rows_processed, c.rows_inserted, c.rows_updated,
       o.batch_id, o.user_name, o.host_name
FROM runs r LEFT JOIN opening o USING (run_id) LEFT JOIN closing c USING (run_id)

)
SELECT process, count(*) AS runs, count(*) FILTER (WHERE status = 'EXITOSO') AS succeeded,
       count(*) FILTER (WHERE status = 'ERROR') AS failed,
       count(*) FILTER (WHERE ended_at IS NULL) AS open_runs,
       avg(duration_seconds) FILTER (WHERE ended_at IS NOT NULL) AS mean_seconds,
       max(duration_seconds) FILTER (WHERE ended_at IS NOT NULL) AS max_seconds,
       max(ended_at) FILTER (WHERE status = 'EXITOSO') AS last_success
FROM folded GROUP BY 1 ORDER BY 1
