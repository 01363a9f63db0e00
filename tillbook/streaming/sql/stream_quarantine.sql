-- The distinct arriving sales that fail a check.
WITH checked AS (
    SELECT DISTINCT lote_id, fila, venta_id, cliente_id, producto_id, fecha, cantidad, monto_total,
        concat_ws(
            ', ',
            CASE WHEN cantidad IS NULL THEN 'cantidad' END,
            CASE WHEN cliente_id IS NOT NULL AND NOT EXISTS (FROM clientes c WHERE c.cliente_id = v.cliente_id)
                THEN 'cliente_id' END,
            CASE WHEN fecha IS NULL THEN 'fecha' END,
            CASE WHEN monto_total IS NULL THEN 'monto_total' END,
            CASE WHEN producto_id IS NOT NULL AND NOT EXISTS (FROM productos p WHERE p.producto_id = v.producto_id)
                THEN 'producto_id' END,
            CASE WHEN venta_id IS NULL THEN 'venta_id' END
        ) AS failed_columns
    FROM ventas_entrantes v
)
SELECT * FROM checked WHERE failed_columns <> ''
