-- Ids joined by chains of shared emails, or shared names and addresses.
WITH RECURSIVE plain AS (
    SELECT cliente_id AS id, nullif(lower(trim(nombre, ' ')), '') AS name,
        nullif(lower(trim(direccion, ' ')), '') AS address, lower(trim(email, ' ')) AS email
    FROM clientes
    WHERE cliente_id IS NOT NULL
), links AS (
    SELECT a.id, b.id AS other FROM plain a JOIN plain b USING (email) WHERE contains(email, '@')
    UNION SELECT a.id, b.id FROM plain a JOIN plain b USING (name, address)
), reachable(id, origin) AS (
    SELECT id, id FROM plain
    UNION SELECT other, origin FROM reachable JOIN links USING (id) WHERE origin < other
), members AS (
    SELECT id AS cliente_id, min(origin) AS cluster_id FROM reachable GROUP BY id
)
SELECT cliente_id, cluster_id, count(*) OVER buyer AS cluster_size,
    coalesce(sum(spent) OVER buyer, 0) AS cluster_total
FROM members
LEFT JOIN (SELECT cliente_id, sum(monto_total) AS spent FROM ventas GROUP BY cliente_id) USING (cliente_id)
WINDOW buyer AS (PARTITION BY cluster_id)
