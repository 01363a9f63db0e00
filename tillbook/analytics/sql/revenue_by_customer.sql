-- Revenue per customer name, ranked.
SELECT c.nombre AS cliente, coalesce(sum(v.monto_total), 0) AS total, count(*) AS total_registros,
    row_number() OVER (ORDER BY total DESC, c.nombre) AS revenue_rank
FROM ventas v
JOIN clientes c ON c.cliente_id = v.cliente_id
JOIN productos p ON p.producto_id = v.producto_id
WHERE v.fecha IS NOT NULL AND c.nombre IS NOT NULL
GROUP BY c.nombre
