-- Sales of customers who are not stored, and whether the customer arrived within 72 hours.
WITH matched AS (
    SELECT DISTINCT lote_id, fila, venta_id, cliente_id, recibido,
        (
            SELECT min(c.recibido) FROM clientes_entrantes c
            WHERE c.cliente_id = v.cliente_id AND c.recibido <= v.recibido + INTERVAL 72 HOUR
        ) AS customer_recibido
    FROM ventas_entrantes v ANTI JOIN clientes USING (cliente_id)
    WHERE cliente_id IS NOT NULL
)
SELECT *,
    CASE
        WHEN customer_recibido <= recibido THEN 'known'
        WHEN customer_recibido > recibido THEN 'waited'
        ELSE 'unmatched'
    END AS status
FROM matched
