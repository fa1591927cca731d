-- The last month's book moved twelve times by the overall roll rates.
-- uses: loan_month_panel roll_rate_matrix
WITH RECURSIVE states AS (
    SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'exit']) AS bucket
), chances AS (
    SELECT origin.bucket AS bucket, target.bucket AS next_bucket, coalesce(
        coalesce(sum(loan_count), 0) / sum(sum(loan_count)) OVER (PARTITION BY origin.bucket),
        (origin.bucket = target.bucket)::DOUBLE) AS chance
    FROM states AS origin CROSS JOIN states AS target
    LEFT JOIN roll_rate_matrix ON from_bucket = origin.bucket AND to_bucket = target.bucket
    GROUP BY origin.bucket, target.bucket
), books AS (
    SELECT 0 AS months_ahead, bucket, count(loan_id)::DOUBLE AS expected_loans
    FROM states LEFT JOIN (FROM loan_month_panel WHERE snapshot_date = DATE '2024-12-01') USING (bucket)
    GROUP BY bucket
    UNION ALL
    SELECT months_ahead + 1, next_bucket, sum(expected_loans * chance)
    FROM books JOIN chances USING (bucket)
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_bucket
)
SELECT * FROM books
