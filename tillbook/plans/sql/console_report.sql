-- The lines of the printed summary.
WITH report AS (
    SELECT v.*, c.nombre AS cliente, p.nombre AS producto
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE v.fecha IS NOT NULL
), totals AS (
    SELECT coalesce(sum(monto_total), 0) AS total, count(*) AS total_registros
    FROM report HAVING count(*) > 0
), top_product AS (
    SELECT producto AS producto_top, coalesce(sum(monto_total), 0) AS monto_producto
    FROM report WHERE producto IS NOT NULL
    GROUP BY producto
    ORDER BY 2 DESC, 1 LIMIT 1
), top_customer AS (
    SELECT cliente AS cliente_top, coalesce(sum(monto_total), 0) AS monto_cliente
    FROM report WHERE cliente IS NOT NULL
    GROUP BY cliente
    ORDER BY 2 DESC, 1 LIMIT 1
), record AS (
    SELECT total, producto_top, monto_producto, cliente_top, monto_cliente, total_registros,
        (SELECT min(fecha) FROM ventas) AS fecha_min, (SELECT max(fecha) FROM ventas) AS fecha_max
    FROM totals LEFT JOIN top_product ON true LEFT JOIN top_customer ON true
), worded AS (
    SELECT *,
        list_transform(
            [total, monto_producto, monto_cliente],
            lambda x: format('Gs. {:,}', (CASE WHEN abs(x) % 2 = 0.5 THEN trunc(x) ELSE round(x) END)::BIGINT)
        ) AS amounts,
        [
            strftime(fecha_min, 'PERÍODO ANALIZADO: %d/%m/%Y') || strftime(fecha_max, ' al %d/%m/%Y'),
            '',
            'MÉTRICAS PRINCIPALES',
            repeat('-', 20),
            '* TOTAL FACTURADO: ' || amounts[1],
            '* PRODUCTO DESTACADO: ' || coalesce(producto_top || ' (' || amounts[2] || ')', '(sin nombre)'),
            '* CLIENTE DESTACADO: ' || coalesce(cliente_top || ' (' || amounts[3] || ')', '(sin nombre)'),
            ''
        ] AS figures
    FROM record
), page AS (
    SELECT repeat('=', 50) AS bar,
        ['', bar, format('{:^50}', 'REPORTE DE VENTAS - RESUMEN'), bar, '', 'FECHA: 01/04/2025 08:00']
            || figures || [bar, 'Total de ventas analizadas: ' || total_registros, bar] AS lines
    FROM worded
)
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM page
