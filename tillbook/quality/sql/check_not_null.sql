-- Nulls in the required columns.
WITH counts(table_name, column_name, row_count, null_count) AS (
    SELECT 'clientes', 'nombre', count(*), count(*) - count(nombre) FROM clientes
    UNION ALL SELECT 'productos', 'nombre', count(*), count(*) - count(nombre) FROM productos
    UNION ALL SELECT 'productos', 'precio', count(*), count(*) - count(precio) FROM productos
    UNION ALL SELECT 'ventas', 'fecha', count(*), count(*) - count(fecha) FROM ventas
    UNION ALL SELECT 'ventas', 'cantidad', count(*), count(*) - count(cantidad) FROM ventas
    UNION ALL SELECT 'ventas', 'monto_total', count(*), count(*) - count(monto_total) FROM ventas
)
SELECT *, null_count = 0 AS passed FROM counts
