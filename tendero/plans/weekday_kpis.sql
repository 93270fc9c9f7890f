WITH lines AS (
  SELECT f.*, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM ticket_facts f
  WHERE date_key BETWEEN 20200101 AND 20301231
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
),
everything AS (SELECT count(DISTINCT ticket_id) AS all_tickets FROM ticket_facts)
SELECT CAST(dayofweek(d) + 1 AS INT) AS weekday, strftime(d, '%A') AS day_name,
       count(DISTINCT ticket_id) AS tickets,
       CAST(sum(total) AS DECIMAL(28,2)) AS sales,
       CAST(sum(total) AS DOUBLE) / count(total) AS avg_line,
       CAST(sum(total) AS DOUBLE) / nullif(count(DISTINCT ticket_id), 0) AS avg_ticket,
       CAST(count(DISTINCT ticket_id) AS DOUBLE) * 100 / nullif(any_value(all_tickets), 0)
         AS ticket_share
FROM lines, everything GROUP BY 1, 2 ORDER BY 1
