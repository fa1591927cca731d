-- Months whose arrears or balance do not follow from the month before.
-- uses: panel_in_cents
SELECT later.loan_id, later.snapshot_date,
    (later.overdue_amt - (earlier.overdue_amt + later.due_amt - later.paid_amt))::DECIMAL(18, 2)
        AS overdue_gap,
    (later.balance - (earlier.balance - later.paid_amt))::DECIMAL(18, 2) AS balance_gap
FROM panel_in_cents AS later
JOIN panel_in_cents AS earlier
    ON earlier.loan_id = later.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = later.snapshot_date
WHERE abs(overdue_gap) > 0.05 OR abs(balance_gap) > 0.05
