-- Silver loans, nulls kept.
-- uses: derived_loan_rows
SELECT * EXCLUDE (restatement_id, received_at) FROM derived_loan_rows WHERE restatement_id IS NULL
