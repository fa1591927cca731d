-- The loans of each vintage by whether they have a label, or why not.
-- uses: silver_loans label_store
SELECT vintage,
    CASE
        WHEN loan_id IN (SELECT loan_id FROM label_store) THEN 'labelled'
        WHEN vintage IS NULL THEN 'no_start_date'
        WHEN vintage < DATE '2022-07-01' THEN 'before_history'
        WHEN vintage > DATE '2024-06-01' THEN 'too_young'
        WHEN last_mob > 6 THEN 'month_missing'
        ELSE 'history_ends'
    END AS status,
    count(*) AS loan_count, count(*) FILTER (worst_dpd >= 30) AS ever_bad_count
FROM (
    SELECT loan_id, date_trunc('month', min(loan_start_date))::DATE AS vintage,
        max(mob) AS last_mob, max(dpd) AS worst_dpd
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
)
GROUP BY ALL
