-- Loans, borrowers and money by month and bucket, with month totals.
-- uses: panel_in_cents
SELECT *, balance_total::DOUBLE
    / nullif(max(balance_total) FILTER (bucket = 'all') OVER (PARTITION BY snapshot_date), 0) AS balance_share
FROM (
    SELECT snapshot_date, coalesce(bucket, 'all') AS bucket, count(*) AS loan_count,
        count(DISTINCT customer_id) AS customer_count,
        sum(coalesce(balance, 0))::DECIMAL(28, 2) AS balance_total,
        sum(coalesce(overdue_amt, 0))::DECIMAL(28, 2) AS overdue_total
    FROM panel_in_cents
    GROUP BY snapshot_date, ROLLUP (panel_in_cents.bucket)
)
