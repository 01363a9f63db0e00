-- The stored sales and the arriving ones.
SELECT * FROM ventas
UNION ALL
SELECT venta_id, cliente_id, producto_id, fecha, cantidad, monto_total FROM ventas_entrantes
