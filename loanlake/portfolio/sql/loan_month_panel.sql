-- Each loan's worst row of each month, with its delinquency bucket.
-- uses: silver_loans
SELECT *, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
    WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
FROM silver_loans
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, snapshot_date
    ORDER BY dpd DESC NULLS LAST, customer_id, loan_start_date, tenure, installment_num,
        loan_amt, due_amt, paid_amt, overdue_amt, balance
) = 1
