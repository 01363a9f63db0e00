-- The headline figures of each request.
WITH report AS (
    SELECT s.solicitud_id, v.monto_total, c.nombre AS cliente, p.nombre AS producto
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    JOIN solicitudes s ON v.fecha BETWEEN coalesce(s.fecha_inicio, v.fecha) AND coalesce(s.fecha_fin, v.fecha)
), totals AS (
    SELECT solicitud_id, coalesce(sum(monto_total), 0) AS total, count(*) AS total_registros
    FROM report GROUP BY solicitud_id
), top_product AS (
    SELECT solicitud_id, producto AS producto_top, coalesce(sum(monto_total), 0) AS monto_producto
    FROM report WHERE producto IS NOT NULL
    GROUP BY solicitud_id, producto
    QUALIFY row_number() OVER (PARTITION BY solicitud_id ORDER BY monto_producto DESC, producto) = 1
), top_customer AS (
    SELECT solicitud_id, cliente AS cliente_top, coalesce(sum(monto_total), 0) AS monto_cliente
    FROM report WHERE cliente IS NOT NULL
    GROUP BY solicitud_id, cliente
    QUALIFY row_number() OVER (PARTITION BY solicitud_id ORDER BY monto_cliente DESC, cliente) = 1
)
SELECT solicitud_id, destinatario,
    total, producto_top, monto_producto, cliente_top, monto_cliente, total_registros
FROM solicitudes
JOIN totals USING (solicitud_id)
LEFT JOIN top_product USING (solicitud_id)
LEFT JOIN top_customer USING (solicitud_id)
