-- The share of loans still free of default by month on book.
-- uses: silver_loans
WITH spans AS (
    SELECT min(mob) AS entry_mob, count(*) FILTER (dpd >= 30) > 0 AS defaulted,
        if(defaulted, min(mob) FILTER (dpd >= 30), max(mob)) AS exit_mob
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND mob IS NOT NULL
    GROUP BY loan_id
), exits AS (
    SELECT mob, count(*) AS at_risk, count(*) FILTER (exit_mob = mob AND defaulted) AS default_count,
        count(*) FILTER (exit_mob = mob AND NOT defaulted) AS censored_count
    FROM (SELECT DISTINCT exit_mob AS mob FROM spans) JOIN spans ON mob BETWEEN entry_mob AND exit_mob
    GROUP BY mob
)
SELECT *, product(1 - default_count / at_risk) OVER (ORDER BY mob) AS survival FROM exits
