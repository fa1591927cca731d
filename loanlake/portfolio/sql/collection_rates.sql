-- Money billed and paid, by the loan's bucket in the month before.
-- uses: panel_in_cents
SELECT this.snapshot_date,
    CASE WHEN earlier.bucket IS NOT NULL THEN earlier.bucket
        WHEN date_trunc('month', this.loan_start_date) = this.snapshot_date THEN 'new'
        WHEN this.loan_start_date IS NULL AND this.mob = 0 THEN 'new'
        ELSE 'unobserved' END AS opening_bucket,
    count(*) AS loan_count,
    coalesce(sum(this.due_amt), 0)::DECIMAL(28, 2) AS billed_total,
    coalesce(sum(this.paid_amt), 0)::DECIMAL(28, 2) AS paid_total,
    paid_total::DOUBLE / nullif(billed_total, 0)::DOUBLE AS collection_rate
FROM panel_in_cents AS this
LEFT JOIN panel_in_cents AS earlier
    ON earlier.loan_id = this.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = this.snapshot_date
GROUP BY this.snapshot_date, opening_bucket
