-- The first twenty labels and the size of the store.
-- uses: label_store
SELECT (row_number() OVER (ORDER BY snapshot_date, loan_id, customer_id, label))::INTEGER AS row_index,
    *, count(*) OVER () AS total_rows
FROM label_store
QUALIFY row_index <= 20
