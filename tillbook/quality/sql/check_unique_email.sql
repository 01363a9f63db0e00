-- Emails on several customer rows.
SELECT email, count(*) AS row_count, count(DISTINCT cliente_id) AS customer_count,
    min(cliente_id) AS first_cliente_id
FROM clientes
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
