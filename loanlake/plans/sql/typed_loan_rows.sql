-- Typed loan rows of both routes: 'raw' (snapshots and restatements) and 'normalized'.
-- uses: landed_loan_rows normalized_loans
SELECT
    route, loan_id, customer_id,
    try_cast(regexp_extract(
        loan_start_date, '^\s*(\d{4}-\d{1,2}-\d{1,2})([ T].*)?\s*$', 1) AS DATE) AS loan_start_date,
    try_cast(trunc(try_cast(regexp_extract(COLUMNS(['tenure', 'installment_num']),
        '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS INTEGER),
    try_cast(regexp_extract(COLUMNS('_amt$|^balance$'),
        '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT),
    snapshot_date, restatement_id, received_at
FROM (
    SELECT 'raw' AS route, * FROM landed_loan_rows
    UNION ALL BY NAME
    SELECT 'normalized' AS route, * FROM normalized_loans
)
