-- Each loan against every earlier loan of the same borrower.
-- uses: loan_month_panel
WITH originated AS (
    SELECT loan_id, customer_id, loan_start_date, first_bad
    FROM (
        SELECT *, min(snapshot_date) FILTER (dpd >= 30) OVER (PARTITION BY loan_id) AS first_bad
        FROM loan_month_panel
    )
    WHERE customer_id IS NOT NULL AND loan_start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1
)
SELECT loan.loan_id, loan.customer_id, loan.loan_start_date, count(earlier.loan_id) AS prior_loans,
    count(*) FILTER (earlier.first_bad <= loan.loan_start_date) AS prior_bad_loans,
    (loan.loan_start_date - max(earlier.loan_start_date))::INTEGER AS days_since_prior
FROM originated AS loan
LEFT JOIN originated AS earlier
    ON earlier.customer_id = loan.customer_id AND earlier.loan_start_date < loan.loan_start_date
GROUP BY loan.loan_id, loan.customer_id, loan.loan_start_date
