-- The rows that break each declared rule.
WITH scores(table_name, column_name, rule, failing_rows) AS (
    SELECT 'clientes', 'cliente_id', 'not_null', count(*) FROM clientes WHERE cliente_id IS NULL
    UNION ALL SELECT 'clientes', 'nombre', 'not_null', count(*) FROM clientes WHERE nombre IS NULL
    UNION ALL SELECT 'productos', 'nombre', 'not_null', count(*) FROM productos WHERE nombre IS NULL
    UNION ALL SELECT 'productos', 'precio', 'not_null', count(*) FROM productos WHERE precio IS NULL
    UNION ALL SELECT 'productos', 'producto_id', 'not_null', count(*) FROM productos WHERE producto_id IS NULL
    UNION ALL SELECT 'ventas', 'cantidad', 'not_null', count(*) FROM ventas WHERE cantidad IS NULL
    UNION ALL SELECT 'ventas', 'fecha', 'not_null', count(*) FROM ventas WHERE fecha IS NULL
    UNION ALL SELECT 'ventas', 'monto_total', 'not_null', count(*) FROM ventas WHERE monto_total IS NULL
    UNION ALL SELECT 'ventas', 'venta_id', 'not_null', count(*) FROM ventas WHERE venta_id IS NULL
    UNION ALL SELECT 'clientes', 'nombre', 'max_length', count(*) FROM clientes WHERE length(nombre) > 100
    UNION ALL SELECT 'clientes', 'email', 'max_length', count(*) FROM clientes WHERE length(email) > 100
    UNION ALL SELECT 'productos', 'nombre', 'max_length', count(*) FROM productos WHERE length(nombre) > 100
    UNION ALL SELECT 'productos', 'categoria', 'max_length', count(*) FROM productos WHERE length(categoria) > 50
    UNION ALL SELECT 'clientes', 'cliente_id', 'unique', count(*)
        FROM (FROM clientes QUALIFY count(cliente_id) OVER (PARTITION BY cliente_id) > 1)
    UNION ALL SELECT 'clientes', 'email', 'unique', count(*)
        FROM (FROM clientes QUALIFY count(email) OVER (PARTITION BY email) > 1)
    UNION ALL SELECT 'productos', 'producto_id', 'unique', count(*)
        FROM (FROM productos QUALIFY count(producto_id) OVER (PARTITION BY producto_id) > 1)
    UNION ALL SELECT 'ventas', 'venta_id', 'unique', count(*)
        FROM (FROM ventas QUALIFY count(venta_id) OVER (PARTITION BY venta_id) > 1)
    UNION ALL SELECT 'ventas', 'cliente_id', 'foreign_key', count(cliente_id)
        FROM ventas ANTI JOIN clientes USING (cliente_id)
    UNION ALL SELECT 'ventas', 'producto_id', 'foreign_key', count(producto_id)
        FROM ventas ANTI JOIN productos USING (producto_id)
)
SELECT * FROM scores
