-- The columns of the three tables, with their rows and values.
WITH census(table_name, column_name, ordinal, data_type, row_count, value_count) AS (
    SELECT 'clientes', 'cliente_id', 1, 'bigint', count(*), count(cliente_id) FROM clientes
    UNION ALL SELECT 'clientes', 'nombre', 2, 'string', count(*), count(nombre) FROM clientes
    UNION ALL SELECT 'clientes', 'email', 3, 'string', count(*), count(email) FROM clientes
    UNION ALL SELECT 'clientes', 'direccion', 4, 'string', count(*), count(direccion) FROM clientes
    UNION ALL SELECT 'productos', 'producto_id', 1, 'bigint', count(*), count(producto_id) FROM productos
    UNION ALL SELECT 'productos', 'nombre', 2, 'string', count(*), count(nombre) FROM productos
    UNION ALL SELECT 'productos', 'precio', 3, 'decimal(10,2)', count(*), count(precio) FROM productos
    UNION ALL SELECT 'productos', 'categoria', 4, 'string', count(*), count(categoria) FROM productos
    UNION ALL SELECT 'ventas', 'venta_id', 1, 'bigint', count(*), count(venta_id) FROM ventas
    UNION ALL SELECT 'ventas', 'cliente_id', 2, 'bigint', count(*), count(cliente_id) FROM ventas
    UNION ALL SELECT 'ventas', 'producto_id', 3, 'bigint', count(*), count(producto_id) FROM ventas
    UNION ALL SELECT 'ventas', 'fecha', 4, 'date', count(*), count(fecha) FROM ventas
    UNION ALL SELECT 'ventas', 'cantidad', 5, 'int', count(*), count(cantidad) FROM ventas
    UNION ALL SELECT 'ventas', 'monto_total', 6, 'decimal(12,2)', count(*), count(monto_total) FROM ventas
)
SELECT * FROM census
