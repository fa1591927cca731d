-- Silver loans in which each restated loan-month is replaced by its winning message.
-- uses: derived_loan_rows silver_loans
WITH winners AS (
    SELECT * EXCLUDE (received_at)
    FROM derived_loan_rows
    WHERE restatement_id IS NOT NULL AND loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC, restatement_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM silver_loans ANTI JOIN winners USING (loan_id, snapshot_date)
