-- The last arriving version of each sale.
SELECT venta_id, cliente_id, producto_id, fecha, cantidad, monto_total, lote_id, fila, recibido
FROM ventas_entrantes
WHERE venta_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
