-- The typed lines of the loan files that have all eleven columns.
-- uses: uploaded_lines
WITH headers AS (
    SELECT file_id, [lower(name) FOR name IN cells] AS names
    FROM uploaded_lines
    WHERE feed = 'loans' AND line_number = 1
), sent AS (
    SELECT file_id, len(cells) = len(names) AS well_formed,
        cells[list_position(names, 'loan_id')] AS loan_id,
        cells[list_position(names, 'customer_id')] AS customer_id,
        cells[list_position(names, 'loan_start_date')] AS loan_start_date,
        cells[list_position(names, 'tenure')] AS tenure,
        cells[list_position(names, 'installment_num')] AS installment_num,
        cells[list_position(names, 'loan_amt')] AS loan_amt,
        cells[list_position(names, 'due_amt')] AS due_amt,
        cells[list_position(names, 'paid_amt')] AS paid_amt,
        cells[list_position(names, 'overdue_amt')] AS overdue_amt,
        cells[list_position(names, 'balance')] AS balance,
        cells[list_position(names, 'snapshot_date')] AS snapshot_date
    FROM uploaded_lines JOIN headers USING (file_id)
    WHERE line_number > 1 AND list_has_all(names, [
        'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
        'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'])
)
SELECT
    file_id, loan_id, customer_id,
    try_cast(regexp_extract(
        loan_start_date, '^\s*(\d{4}-\d{1,2}-\d{1,2})([ T].*)?\s*$', 1) AS DATE) AS loan_start_date,
    try_cast(trunc(try_cast(regexp_extract(COLUMNS(['tenure', 'installment_num']),
        '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS INTEGER),
    try_cast(regexp_extract(COLUMNS('_amt$|^balance$'),
        '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT),
    try_cast(regexp_extract(
        translate(snapshot_date, './', '--'), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS snapshot_date,
    well_formed
FROM sent
