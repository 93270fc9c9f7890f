SELECT e.employee_id, e.store_id, count(DISTINCT f.ticket_id) AS tickets, count(*) AS lines,
       CAST(sum(f.quantity) AS DECIMAL(28,4)) AS units,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS sales
FROM ticket_facts f JOIN employee_versions e ON e.employee_key = f.employee_key
GROUP BY 1, 2 ORDER BY 1, 2
