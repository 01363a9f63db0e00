-- Total, count and exact mean per category. The mean is worked out in whole cents.
WITH sums AS (
    SELECT categoria, sum(monto_total) AS total, count(*) AS sales, count(monto_total) AS amounts
    FROM ventas JOIN productos USING (producto_id)
    GROUP BY categoria
)
SELECT categoria, total AS total_ventas, sales AS total_transacciones,
    (sign(total) * (((abs(total) * 200)::HUGEINT + amounts) // (2 * amounts)) * 0.01)::DECIMAL(12, 2)
        AS promedio_venta,
    rank() OVER (ORDER BY total DESC NULLS FIRST) AS revenue_rank
FROM sums
