-- The headline figures, subject and attachment of each month.
WITH report AS (
    SELECT v.*, c.nombre AS cliente, p.nombre AS producto, date_trunc('month', fecha)::DATE AS month_start
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL
), totals AS (
    SELECT month_start, coalesce(sum(monto_total), 0) AS total, count(*) AS total_registros
    FROM report GROUP BY month_start
), top_product AS (
    SELECT month_start, producto AS producto_top, coalesce(sum(monto_total), 0) AS monto_producto
    FROM report WHERE producto IS NOT NULL
    GROUP BY month_start, producto
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY monto_producto DESC, producto) = 1
), top_customer AS (
    SELECT month_start, cliente AS cliente_top, coalesce(sum(monto_total), 0) AS monto_cliente
    FROM report WHERE cliente IS NOT NULL
    GROUP BY month_start, cliente
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY monto_cliente DESC, cliente) = 1
)
SELECT month_start, total, producto_top, monto_producto, cliente_top, monto_cliente, total_registros,
    strftime(month_start, 'REPORTE VENTAS %d-%m-%Y') || strftime(last_day(month_start), ' al %d-%m-%Y')
        AS subject,
    strftime(month_start, 'reporte_ventas_%Y%m%d') || strftime(last_day(month_start), '_%Y%m%d.xlsx')
        AS attachment
FROM totals LEFT JOIN top_product USING (month_start) LEFT JOIN top_customer USING (month_start)
