-- Every customer with all those reachable through shared identifiers.
-- This pairs all holders of an identifier, so it is only fit for small samples.
-- uses: unique_attributes
WITH RECURSIVE holdings AS (
    SELECT customer_id, tax_ref AS identifier FROM unique_attributes WHERE tax_ref SIMILAR TO 'TX-\d+'
    UNION
    SELECT customer_id, device_ref FROM unique_attributes WHERE device_ref SIMILAR TO 'DV-\d+'
), links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (identifier)
    WHERE one.customer_id <> other.customer_id
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM unique_attributes WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
