SELECT sales_key,
       CASE WHEN total > 0 THEN CAST(margin AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0 END
         AS margin_pct
FROM ticket_facts
