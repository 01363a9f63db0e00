-- Staged text in the declared types, with the columns that do not fit.
WITH typed AS (
    SELECT fila_id, hoja,
        try_cast(regexp_extract(venta_id, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS venta_id,
        try_cast(regexp_extract(cliente_id, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS cliente_id,
        try_cast(regexp_extract(producto_id, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS producto_id,
        CASE WHEN regexp_full_match(fecha, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *') AND trim(fecha) >= '0001'
            THEN try_strptime(trim(fecha), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
        END AS fecha,
        try_cast(regexp_extract(cantidad, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS INT) AS cantidad,
        try_cast(regexp_extract(monto_total, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(12, 2))
            AS monto_total,
        nombre, email, direccion,
        try_cast(regexp_extract(precio, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(10, 2))
            AS precio,
        categoria
    FROM filas_texto
)
SELECT typed.*,
    concat_ws(
        ', ',
        CASE WHEN trim(raw.cantidad, ' ') <> '' AND typed.cantidad IS NULL THEN 'cantidad' END,
        CASE WHEN length(raw.categoria) > 50 THEN 'categoria' END,
        CASE WHEN trim(raw.cliente_id, ' ') <> '' AND typed.cliente_id IS NULL THEN 'cliente_id' END,
        CASE WHEN length(raw.email) > 100 THEN 'email' END,
        CASE WHEN trim(raw.fecha, ' ') <> '' AND typed.fecha IS NULL THEN 'fecha' END,
        CASE WHEN trim(raw.monto_total, ' ') <> '' AND typed.monto_total IS NULL THEN 'monto_total' END,
        CASE WHEN length(raw.nombre) > 100 THEN 'nombre' END,
        CASE WHEN trim(raw.precio, ' ') <> '' AND typed.precio IS NULL THEN 'precio' END,
        CASE WHEN trim(raw.producto_id, ' ') <> '' AND typed.producto_id IS NULL THEN 'producto_id' END,
        CASE WHEN trim(raw.venta_id, ' ') <> '' AND typed.venta_id IS NULL THEN 'venta_id' END
    ) AS violations
FROM typed JOIN filas_texto raw USING (fila_id)
