-- Versions of each customer's occupation and number of dependents.
-- uses: unique_attributes
WITH marked AS (
    SELECT *, row_number() OVER timeline = 1
        OR occupation IS DISTINCT FROM lag(occupation) OVER timeline
        OR dependents_count IS DISTINCT FROM lag(dependents_count) OVER timeline AS opens
    FROM unique_attributes
    WHERE customer_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT customer_id, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
    occupation, dependents_count, count(*)::INTEGER AS snapshot_count
FROM (SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS version FROM marked)
GROUP BY customer_id, version, occupation, dependents_count
