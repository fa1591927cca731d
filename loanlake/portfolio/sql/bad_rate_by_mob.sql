-- The share of bad rows of completed loans by month on book.
-- uses: silver_loans
SELECT mob, count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_count, bad_count / row_count AS bad_rate
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01' AND mob IS NOT NULL
GROUP BY mob
ORDER BY mob
