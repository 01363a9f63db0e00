-- The brief report rows, newest first.
SELECT v.fecha, c.nombre AS cliente, p.nombre AS producto, v.monto_total
FROM ventas v
JOIN clientes c ON c.cliente_id = v.cliente_id
JOIN productos p ON p.producto_id = v.producto_id
WHERE v.fecha IS NOT NULL
ORDER BY v.fecha DESC
