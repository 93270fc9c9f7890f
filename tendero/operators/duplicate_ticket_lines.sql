SELECT min(sales_key) AS first_sales_key, ticket_id, line_number, date_key, product_key,
       store_key, count(*) AS copies, CAST(total * (count(*) - 1) AS DECIMAL(28,2)) AS extra_sales
FROM ticket_facts
GROUP BY date_key, product_key, customer_key, store_key, employee_key, ticket_id, line_number,
         quantity, unit_price, discount, tax, total, cost, margin, source
HAVING count(*) > 1 ORDER BY 1
