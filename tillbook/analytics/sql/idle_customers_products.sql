-- Customers and products without a sale in 2023.
WITH activity AS (
    SELECT 'clientes' AS table_name, cliente_id AS id, nombre, fecha
    FROM clientes LEFT JOIN ventas USING (cliente_id)
    UNION ALL
    SELECT 'productos', producto_id, nombre, fecha FROM productos LEFT JOIN ventas USING (producto_id)
)
SELECT table_name, id, min(nombre) AS nombre,
    max(fecha) FILTER (year(fecha) < 2023) AS last_sale_before,
    min(fecha) FILTER (year(fecha) > 2023) AS first_sale_after
FROM activity
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING count(*) FILTER (year(fecha) = 2023) = 0
