-- The label that stands for each customer and month.
-- uses: label_store
SELECT customer_id, snapshot_date, label, label_def
FROM label_store
QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY loan_id, label DESC) = 1
