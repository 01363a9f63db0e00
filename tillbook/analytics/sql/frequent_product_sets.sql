-- Frequent sets of products, grown one product at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_id, fecha) AS basket, producto_id
    FROM ventas ANTI JOIN (SELECT * FROM clientes WHERE nombre = 'CLIENTE OCASIONAL') USING (cliente_id)
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL AND producto_id IS NOT NULL
), occurrences(ids, basket) AS (
    SELECT DISTINCT []::BIGINT[], basket FROM items
    UNION ALL
    SELECT list_append(ids, producto_id), basket
    FROM occurrences JOIN items USING (basket)
    WHERE len(ids) = 0 OR producto_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, producto_id) >= (SELECT greatest(5, max(basket) / 2000) FROM items)
), frequent AS (
    SELECT ids, count(*) AS baskets FROM occurrences WHERE len(ids) > 0 GROUP BY ids
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets,
    NOT EXISTS (
        SELECT 1 FROM frequent larger WHERE len(larger.ids) > len(f.ids) AND list_has_all(larger.ids, f.ids)
    ) AS maximal
FROM frequent f
