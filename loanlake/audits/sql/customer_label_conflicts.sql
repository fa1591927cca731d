-- Customer-months with several labels.
-- uses: label_store
SELECT customer_id, snapshot_date, count(*) AS label_count, count(DISTINCT loan_id) AS loan_count,
    sum(label)::BIGINT AS bad_count, first(label ORDER BY loan_id, label DESC) AS kept_label,
    kept_label = 0 AND bad_count > 0 AS default_hidden
FROM label_store
GROUP BY customer_id, snapshot_date
HAVING count(*) > 1
