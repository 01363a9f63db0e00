-- The detected period.
SELECT min(fecha) AS fecha_min, max(fecha) AS fecha_max FROM ventas
