-- Moves between delinquency buckets from each month to the next.
-- uses: loan_month_panel
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate
FROM (
    SELECT earlier.snapshot_date, earlier.bucket AS from_bucket, coalesce(later.bucket, 'exit') AS to_bucket,
        count(*) AS loan_count
    FROM loan_month_panel AS earlier
    LEFT JOIN loan_month_panel AS later
        ON later.loan_id = earlier.loan_id AND later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
    WHERE earlier.snapshot_date < DATE '2024-12-01'
    GROUP BY ALL
)
