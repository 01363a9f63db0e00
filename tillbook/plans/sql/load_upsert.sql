-- The stored sales with the last arriving version of each id merged in.
WITH winners AS (
    SELECT * FROM ventas_entrantes
    WHERE venta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
)
SELECT * FROM ventas ANTI JOIN winners USING (venta_id)
UNION ALL
SELECT venta_id, cliente_id, producto_id, fecha, cantidad, monto_total FROM winners
