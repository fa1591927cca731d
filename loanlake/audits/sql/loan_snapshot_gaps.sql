-- Runs of months missing between two rows of a loan.
-- uses: loan_month_panel
SELECT earlier.loan_id, (earlier.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (later.snapshot_date - INTERVAL 1 MONTH)::DATE AS gap_end,
    (datediff('month', earlier.snapshot_date, later.snapshot_date) - 1)::INTEGER AS months_missing,
    coalesce(earlier.mob < 6 AND later.mob > 6, false) AS label_month_lost
FROM loan_month_panel AS earlier
ASOF JOIN loan_month_panel AS later
    ON earlier.loan_id = later.loan_id AND earlier.snapshot_date < later.snapshot_date
WHERE months_missing > 0
