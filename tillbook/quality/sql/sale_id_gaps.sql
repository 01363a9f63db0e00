-- Runs of missing sale ids.
WITH ids AS (
    SELECT venta_id, lead(venta_id) OVER serial AS next_id,
        max(fecha) AS fecha_before, lead(min(fecha)) OVER serial AS fecha_after
    FROM ventas
    WHERE venta_id IS NOT NULL
    GROUP BY venta_id
    WINDOW serial AS (ORDER BY venta_id)
)
SELECT venta_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - 1 - venta_id AS missing_count,
    fecha_before, fecha_after
FROM ids
WHERE next_id - 1 > venta_id
