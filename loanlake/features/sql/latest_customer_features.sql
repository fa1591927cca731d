-- Each customer's newest row from each feature feed.
-- uses: unique_clickstream unique_attributes unique_financials
SELECT *
FROM (
    SELECT customer_id, snapshot_date AS clickstream_date, * EXCLUDE (customer_id, snapshot_date)
    FROM unique_clickstream QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
)
FULL JOIN (
    SELECT customer_id, snapshot_date AS attributes_date, * EXCLUDE (customer_id, snapshot_date)
    FROM unique_attributes QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
) USING (customer_id)
FULL JOIN (
    SELECT customer_id, snapshot_date AS financials_date, * EXCLUDE (customer_id, snapshot_date)
    FROM unique_financials QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
) USING (customer_id)
WHERE customer_id IS NOT NULL
