-- Complete sales that are equal in all but their id.
SELECT cliente_id, producto_id, fecha, cantidad, monto_total,
    count(DISTINCT venta_id) AS id_count, min(venta_id) AS first_venta_id, max(venta_id) AS last_venta_id,
    (monto_total * (id_count - 1))::DECIMAL(38, 2) AS excess_amount
FROM ventas
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING id_count > 1
