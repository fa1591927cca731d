-- Bad rates by occupation, age band and credit mix, with all subtotals.
-- uses: application_time_features
SELECT grouping(occupation, age_band, credit_mix)::INTEGER AS rolled_up, occupation, age_band, credit_mix,
    count(*) AS loan_count, sum(label)::BIGINT AS bad_count, avg(label) AS bad_rate
FROM (
    SELECT *, CASE WHEN floor(age) BETWEEN 18 AND 29 THEN '18-29'
        WHEN floor(age) BETWEEN 30 AND 44 THEN '30-44' WHEN floor(age) BETWEEN 45 AND 59 THEN '45-59'
        WHEN floor(age) BETWEEN 60 AND 99 THEN '60-99' ELSE 'unknown' END AS age_band
    FROM application_time_features
)
GROUP BY CUBE (occupation, age_band, credit_mix)
HAVING count(*) > 0
