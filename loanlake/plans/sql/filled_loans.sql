-- Silver loans with 0 for every missing number.
-- uses: typed_loan_rows
SELECT
    *,
    installment_num AS mob,
    coalesce(ceil(overdue_amt::DOUBLE / nullif(due_amt, 0)::DOUBLE)::INTEGER, 0) AS installments_missed,
    CASE WHEN installments_missed > 0
        THEN (snapshot_date - to_months(installments_missed))::DATE END AS first_missed_date,
    CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd
FROM (
    SELECT loan_id, customer_id, loan_start_date,
        ifnull(COLUMNS('^tenure$|_num$|_amt$|^balance$'), 0), snapshot_date
    FROM typed_loan_rows
    WHERE route = 'normalized'
)
