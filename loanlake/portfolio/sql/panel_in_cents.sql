-- The loan panel with its amounts in exact cents.
-- uses: loan_month_panel
SELECT loan_id, customer_id, loan_start_date, snapshot_date, mob, dpd, bucket, overdue_amt > 0 AS in_arrears,
    COLUMNS('_amt$|^balance$')::DOUBLE::DECIMAL(28, 2)
FROM loan_month_panel
