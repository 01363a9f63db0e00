-- Billed against list-price amounts per month and category.
WITH compared AS (
    SELECT fecha, categoria, monto_total, cantidad * precio::DECIMAL(21, 2) AS listed
    FROM ventas v
    JOIN clientes c ON c.cliente_id = v.cliente_id
    JOIN productos p ON p.producto_id = v.producto_id
    WHERE fecha IS NOT NULL AND monto_total IS NOT NULL AND listed IS NOT NULL
)
SELECT date_trunc('month', fecha)::DATE AS month_start, categoria,
    sum(monto_total) AS billed, sum(listed) AS list_amount, billed - list_amount AS difference,
    count(*) FILTER (monto_total < listed) AS rows_below,
    count(*) FILTER (monto_total = listed) AS rows_equal,
    count(*) FILTER (monto_total > listed) AS rows_above,
    billed::DOUBLE / nullif(list_amount, 0)::DOUBLE AS billed_ratio
FROM compared
GROUP BY 1, 2
