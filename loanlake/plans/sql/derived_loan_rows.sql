-- Snapshots and restatements with their days past due, nulls kept.
-- uses: typed_loan_rows
SELECT
    * EXCLUDE (route, restatement_id, received_at),
    installment_num AS mob,
    CASE WHEN due_amt = 0 OR due_amt IS NULL THEN 0
        ELSE ceil(overdue_amt::DOUBLE / due_amt::DOUBLE)::INTEGER END AS installments_missed,
    CASE WHEN installments_missed > 0
        THEN (snapshot_date - to_months(installments_missed))::DATE END AS first_missed_date,
    CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd,
    restatement_id, received_at
FROM typed_loan_rows
WHERE route = 'raw'
