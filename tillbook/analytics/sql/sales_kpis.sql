-- The headline record.
WITH report AS (
    SELECT v.*, c.nombre AS cliente, p.nombre AS producto
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL
), totals AS (
    SELECT coalesce(sum(monto_total), 0) AS total, count(*) AS total_registros
    FROM report HAVING count(*) > 0
), top_product AS (
    SELECT producto AS producto_top, coalesce(sum(monto_total), 0) AS monto_producto
    FROM report WHERE producto IS NOT NULL
    GROUP BY producto
    ORDER BY 2 DESC, 1 LIMIT 1
), top_customer AS (
    SELECT cliente AS cliente_top, coalesce(sum(monto_total), 0) AS monto_cliente
    FROM report WHERE cliente IS NOT NULL
    GROUP BY cliente
    ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT total, producto_top, monto_producto, cliente_top, monto_cliente, total_registros,
    (SELECT min(fecha) FROM ventas) AS fecha_min, (SELECT max(fecha) FROM ventas) AS fecha_max
FROM totals LEFT JOIN top_product ON true LEFT JOIN top_customer ON true
