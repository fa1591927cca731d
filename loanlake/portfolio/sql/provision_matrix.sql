-- Each bucket's twelve-month default rate in 2023, applied to the balances of December 2024.
-- uses: panel_in_cents
SELECT bucket, count(defaulted) AS observed_count, avg(defaulted::INTEGER) AS default_rate,
    count(*) FILTER (is_open) AS open_loans,
    coalesce(sum(balance) FILTER (is_open), 0)::DECIMAL(28, 2) AS open_balance,
    default_rate * open_balance::DOUBLE AS expected_default_balance
FROM (
    SELECT bucket, balance, snapshot_date = DATE '2024-12-01' AS is_open,
        CASE WHEN year(snapshot_date) = 2023 THEN EXISTS (
            FROM panel_in_cents AS later
            WHERE later.loan_id = this.loan_id AND later.dpd >= 90
                AND later.snapshot_date BETWEEN this.snapshot_date AND this.snapshot_date + INTERVAL 12 MONTH
        ) END AS defaulted
    FROM panel_in_cents AS this
)
GROUP BY bucket
