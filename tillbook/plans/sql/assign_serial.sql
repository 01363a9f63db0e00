-- Arriving sales with ids given to those that lack one.
WITH highest AS (
    SELECT greatest(max(venta_id), 0) AS id
    FROM (SELECT venta_id FROM ventas UNION ALL SELECT venta_id FROM ventas_entrantes)
)
SELECT lote_id, fila,
    coalesce(
        v.venta_id,
        (SELECT id FROM highest) + row_number() OVER (PARTITION BY v.venta_id ORDER BY recibido, lote_id, fila)
    ) AS venta_id,
    v.venta_id IS NULL AS assigned
FROM (SELECT DISTINCT * FROM ventas_entrantes) v
