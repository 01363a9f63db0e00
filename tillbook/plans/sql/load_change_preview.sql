-- What merging would do to each arriving id.
WITH compared AS (
    SELECT 'clientes' AS table_name, cliente_id AS id, versions, count(s.cliente_id) AS stored_rows,
        concat_ws(
            ', ',
            max(CASE WHEN s.nombre IS DISTINCT FROM w.nombre THEN 'nombre' END),
            max(CASE WHEN s.email IS DISTINCT FROM w.email THEN 'email' END),
            max(CASE WHEN s.direccion IS DISTINCT FROM w.direccion THEN 'direccion' END)
        ) AS differing
    FROM (
        SELECT *, count(DISTINCT (lote_id, fila)) OVER (PARTITION BY cliente_id) AS versions
        FROM clientes_entrantes
        QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
    ) w
    LEFT JOIN clientes s USING (cliente_id)
    GROUP BY 2, 3
    UNION ALL
    SELECT 'productos' AS table_name, producto_id AS id, versions, count(s.producto_id) AS stored_rows,
        concat_ws(
            ', ',
            max(CASE WHEN s.nombre IS DISTINCT FROM w.nombre THEN 'nombre' END),
            max(CASE WHEN s.precio IS DISTINCT FROM w.precio THEN 'precio' END),
            max(CASE WHEN s.categoria IS DISTINCT FROM w.categoria THEN 'categoria' END)
        ) AS differing
    FROM (
        SELECT *, count(DISTINCT (lote_id, fila)) OVER (PARTITION BY producto_id) AS versions
        FROM productos_entrantes
        QUALIFY row_number() OVER (PARTITION BY producto_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
    ) w
    LEFT JOIN productos s USING (producto_id)
    GROUP BY 2, 3
    UNION ALL
    SELECT 'ventas' AS table_name, venta_id AS id, versions, count(s.venta_id) AS stored_rows,
        concat_ws(
            ', ',
            max(CASE WHEN s.cliente_id IS DISTINCT FROM w.cliente_id THEN 'cliente_id' END),
            max(CASE WHEN s.producto_id IS DISTINCT FROM w.producto_id THEN 'producto_id' END),
            max(CASE WHEN s.fecha IS DISTINCT FROM w.fecha THEN 'fecha' END),
            max(CASE WHEN s.cantidad IS DISTINCT FROM w.cantidad THEN 'cantidad' END),
            max(CASE WHEN s.monto_total IS DISTINCT FROM w.monto_total THEN 'monto_total' END)
        ) AS differing
    FROM (
        SELECT *, count(DISTINCT (lote_id, fila)) OVER (PARTITION BY venta_id) AS versions
        FROM ventas_entrantes
        QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
    ) w
    LEFT JOIN ventas s USING (venta_id)
    GROUP BY 2, 3
)
SELECT table_name, id, versions, stored_rows,
    CASE WHEN stored_rows = 0 THEN '' ELSE differing END AS changed_columns,
    CASE
        WHEN stored_rows = 0 THEN 'insert'
        WHEN stored_rows = 1 AND differing = '' THEN 'unchanged'
        ELSE 'update'
    END AS action
FROM compared
WHERE id IS NOT NULL
