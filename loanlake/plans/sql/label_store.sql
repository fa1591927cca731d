-- One label per silver row at month on book 6.
-- uses: silver_loans
SELECT loan_id, customer_id, if(dpd >= 30, 1, 0) AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM silver_loans
WHERE mob = 6
