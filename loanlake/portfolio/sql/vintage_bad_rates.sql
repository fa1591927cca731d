-- Bad and ever-bad loans by cohort and month on book.
-- uses: silver_loans
SELECT vintage, mob, count(DISTINCT loan_id) AS loan_count,
    count(DISTINCT loan_id) FILTER (dpd >= 30) AS bad_count,
    count(DISTINCT loan_id) FILTER (first_bad_mob <= mob) AS ever_bad_count,
    bad_count / loan_count AS bad_rate, ever_bad_count / loan_count AS ever_bad_rate
FROM (
    SELECT *, date_trunc('month', min(loan_start_date) OVER (PARTITION BY loan_id))::DATE AS vintage,
        min(mob) FILTER (dpd >= 30) OVER (PARTITION BY loan_id) AS first_bad_mob
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND mob IS NOT NULL
)
WHERE vintage IS NOT NULL
GROUP BY vintage, mob
