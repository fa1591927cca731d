-- Bronze loans with unrepaired dates.
-- uses: landed_loan_rows
SELECT * EXCLUDE (restatement_id, received_at) FROM landed_loan_rows WHERE restatement_id IS NULL
