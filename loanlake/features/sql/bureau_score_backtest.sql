-- The area under the ROC curve, from rank sums, and the KS statistic of the bureau score by vintage.
-- uses: application_time_features
WITH ranked AS (
    SELECT vintage, label,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank,
        sum(label) OVER by_score / nullif(sum(label) OVER cohort, 0)
            - sum(1 - label) OVER by_score / nullif(sum(1 - label) OVER cohort, 0) AS gap
    FROM (SELECT *, date_trunc('month', loan_start_date)::DATE AS vintage FROM application_time_features)
    WHERE bureau_score IS NOT NULL
    WINDOW cohort AS (PARTITION BY vintage), by_score AS (PARTITION BY vintage ORDER BY bureau_score)
)
SELECT vintage, count(*) AS loan_count, sum(label)::BIGINT AS bad_count,
    (avg(middle_rank) FILTER (label = 0) - (loan_count - bad_count + 1) / 2) / nullif(bad_count, 0) AS auc,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY vintage
