-- The five best product names of each month and category.
WITH names AS (
    SELECT date_trunc('month', fecha)::DATE AS month_start, categoria, p.nombre AS producto,
        coalesce(sum(monto_total), 0) AS total, coalesce(sum(cantidad), 0)::BIGINT AS units
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL AND p.nombre IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, categoria,
    (row_number() OVER (PARTITION BY month_start, categoria ORDER BY total DESC, producto))::INT
        AS revenue_rank,
    producto, total, units
FROM names
QUALIFY revenue_rank <= 5
