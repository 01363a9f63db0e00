-- Products classed by cumulative revenue.
WITH names AS (
    SELECT p.nombre AS producto, sum(monto_total) AS total
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL AND p.nombre IS NOT NULL
    GROUP BY ALL HAVING total > 0
), running AS (
    SELECT *, sum(total) OVER (ORDER BY total DESC, producto) AS cumulative_total, sum(total) OVER () AS overall
    FROM names
)
SELECT producto, total, cumulative_total, cumulative_total::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN (cumulative_total - total) * 100 < overall * 80 THEN 'A'
        WHEN (cumulative_total - total) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
