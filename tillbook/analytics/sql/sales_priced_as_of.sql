-- Arriving sales at the list price in force when their day began.
WITH winners AS (
    SELECT * FROM ventas_entrantes
    WHERE venta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
), priced AS (
    SELECT v.*,
        (
            SELECT precio FROM productos_entrantes p
            WHERE p.producto_id = v.producto_id AND precio IS NOT NULL AND p.recibido < v.fecha
            ORDER BY p.recibido DESC, p.lote_id DESC, p.fila DESC LIMIT 1
        ) AS announced,
        (SELECT max(precio) FROM productos p WHERE p.producto_id = v.producto_id) AS listed
    FROM winners v
)
SELECT venta_id, producto_id, fecha, cantidad, monto_total, coalesce(announced, listed) AS precio_unitario,
    CASE WHEN announced IS NOT NULL THEN 'update' WHEN listed IS NOT NULL THEN 'stored' ELSE 'none' END
        AS price_source,
    (cantidad * precio_unitario::DECIMAL(21, 2))::DECIMAL(21, 2) AS total_calculado
FROM priced
