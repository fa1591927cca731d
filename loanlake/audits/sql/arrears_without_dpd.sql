-- Rows with arrears whose days past due are unknown.
-- uses: silver_loans
SELECT loan_id, customer_id, snapshot_date, mob, overdue_amt,
    CASE WHEN due_amt IS NULL THEN 'due_missing' WHEN due_amt = 0 THEN 'due_zero'
        WHEN due_amt < 0 THEN 'due_negative' END AS reason,
    coalesce(mob = 6, false) AS labelled_good
FROM silver_loans
WHERE overdue_amt > 0 AND dpd IS NULL
