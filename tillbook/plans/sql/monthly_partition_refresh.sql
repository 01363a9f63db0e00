-- Each month before and after the arriving sales are merged.
WITH winners AS (
    SELECT * FROM ventas_entrantes
    WHERE venta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, lote_id DESC, fila DESC) = 1
), versions AS (
    SELECT v.fecha, v.monto_total, true AS was_there, w.venta_id IS NULL AS stays
    FROM ventas v LEFT JOIN winners w ON w.venta_id = v.venta_id
    UNION ALL
    SELECT fecha, monto_total, false, true FROM winners
)
SELECT date_trunc('month', fecha)::DATE AS month_start,
    count(*) FILTER (was_there) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(monto_total) FILTER (was_there), 0) AS total_before,
    coalesce(sum(monto_total) FILTER (stays), 0) AS total_after,
    bool_or(was_there <> stays) AS touched
FROM versions
GROUP BY 1
