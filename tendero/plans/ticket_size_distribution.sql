WITH tickets AS (
  SELECT ticket_id, count(*) AS lines_per_ticket, sum(total) AS value
  FROM ticket_facts WHERE ticket_id IS NOT NULL GROUP BY ticket_id
)
SELECT lines_per_ticket, count(*) AS tickets,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM tickets GROUP BY lines_per_ticket ORDER BY lines_per_ticket
