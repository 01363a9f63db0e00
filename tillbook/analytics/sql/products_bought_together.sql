-- Frequent pairs of products, with confidence and lift.
WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_id, fecha) AS basket, producto_id
    FROM ventas ANTI JOIN (SELECT * FROM clientes WHERE nombre = 'CLIENTE OCASIONAL') USING (cliente_id)
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL AND producto_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY producto_id) AS baskets, max(basket) OVER () AS n FROM items
)
SELECT a.producto_id AS producto_id_a, b.producto_id AS producto_id_b,
    count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
    count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.producto_id < b.producto_id
GROUP BY a.producto_id, b.producto_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 3 AND count(*) * 50000 >= a.n
