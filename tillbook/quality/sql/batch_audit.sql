-- What each arriving batch brought.
WITH arrived AS (
    SELECT 'clientes' AS sheet, lote_id, fila, recibido, cliente_id AS id FROM clientes_entrantes
    UNION ALL SELECT 'productos', lote_id, fila, recibido, producto_id FROM productos_entrantes
    UNION ALL SELECT 'ventas', lote_id, fila, recibido, venta_id FROM ventas_entrantes
)
SELECT lote_id, min(recibido) AS recibido,
    count(DISTINCT fila) FILTER (sheet = 'clientes') AS customer_rows,
    count(DISTINCT fila) FILTER (sheet = 'productos') AS product_rows,
    count(DISTINCT fila) FILTER (sheet = 'ventas') AS sale_rows,
    count(*) - count(DISTINCT (sheet, fila)) AS repeated_rows,
    count(DISTINCT (sheet, fila)) FILTER (id IS NULL) AS rows_without_id,
    CASE WHEN count(DISTINCT sheet) = 3 THEN 'CARGA COMPLETADA' ELSE 'CARGA PARCIAL' END AS verdict
FROM arrived
GROUP BY lote_id
