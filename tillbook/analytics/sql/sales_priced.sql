-- The report rows of 2023 with their amount at list price.
SELECT v.venta_id, c.nombre AS cliente, p.nombre AS producto, p.categoria, v.fecha, v.cantidad,
    p.precio AS precio_unitario, v.monto_total,
    (v.cantidad * p.precio::DECIMAL(21, 2))::DECIMAL(21, 2) AS total_calculado
FROM ventas v
JOIN clientes c ON c.cliente_id = v.cliente_id
JOIN productos p ON p.producto_id = v.producto_id
WHERE v.fecha BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
