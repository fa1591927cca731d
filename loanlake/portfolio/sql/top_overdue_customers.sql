-- Each month's twenty customers with the largest arrears.
-- uses: panel_in_cents
SELECT snapshot_date,
    (row_number() OVER (PARTITION BY snapshot_date ORDER BY sum(overdue_amt) DESC, customer_id))::INTEGER
        AS place,
    customer_id, sum(overdue_amt)::DECIMAL(28, 2) AS overdue_total, count(*) AS loan_count,
    max(dpd) AS worst_dpd
FROM panel_in_cents
WHERE customer_id IS NOT NULL AND in_arrears
GROUP BY snapshot_date, customer_id
QUALIFY place <= 20
