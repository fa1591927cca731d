-- Pearson's coefficient for every two of the label and the risk features.
-- uses: application_values
WITH names(name) AS (
    SELECT unnest(['fe_' || number FOR number IN range(1, 11)] || [
        'label', 'stability_score', 'interest_rate', 'utilization_ratio', 'late_payment_count', 'bureau_score'])
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
        nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM application_values AS a
    JOIN application_values AS b ON a.loan_id = b.loan_id AND a.name < b.name
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM names AS a(column_a)
JOIN names AS b(column_b) ON column_a < column_b
LEFT JOIN measured USING (column_a, column_b)
