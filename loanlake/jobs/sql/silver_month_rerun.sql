-- Silver loans with only March 2024 corrected.
-- uses: silver_loans upsert_loan_restatements
SELECT * FROM silver_loans WHERE snapshot_date <> DATE '2024-03-01'
UNION ALL
SELECT * EXCLUDE (restatement_id) FROM upsert_loan_restatements WHERE snapshot_date = DATE '2024-03-01'
