-- Null and repeated ids.
WITH distinct_rows AS (
    SELECT 'clientes' AS table_name, cliente_id AS id, n FROM (SELECT *, count(*) AS n FROM clientes GROUP BY ALL)
    UNION ALL SELECT 'productos', producto_id, n FROM (SELECT *, count(*) AS n FROM productos GROUP BY ALL)
    UNION ALL SELECT 'ventas', venta_id, n FROM (SELECT *, count(*) AS n FROM ventas GROUP BY ALL)
)
SELECT table_name, id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
    sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM distinct_rows
GROUP BY table_name, id
HAVING id IS NULL OR sum(n) > 1
