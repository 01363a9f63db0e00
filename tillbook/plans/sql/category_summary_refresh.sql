-- The category summary, computed afresh from the merged sales.
WITH winners AS (
    SELECT * FROM ventas_entrantes
    WHERE venta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
), merged AS (
    SELECT * FROM ventas ANTI JOIN winners USING (venta_id)
    UNION ALL
    SELECT venta_id, cliente_id, producto_id, fecha, cantidad, monto_total FROM winners
), sums AS (
    SELECT categoria, sum(monto_total) AS total, count(*) AS sales, count(monto_total) AS amounts
    FROM merged JOIN productos USING (producto_id)
    GROUP BY categoria
)
SELECT categoria, total AS total_ventas, sales AS total_transacciones,
    (sign(total) * (((abs(total) * 200)::HUGEINT + amounts) // (2 * amounts)) * 0.01)::DECIMAL(12, 2)
        AS promedio_venta
FROM sums
