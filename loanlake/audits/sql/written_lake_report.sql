-- Rows, loans and bad rows per layer, by month and in total, without a range of months.
-- uses: history_months=every_month raw_loans silver_loans label_store
SELECT *, bad_count / nullif(row_count, 0) AS bad_rate
FROM (
    SELECT 'bronze' AS layer, snapshot_date, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
        NULL::BIGINT AS bad_count
    FROM raw_loans GROUP BY ROLLUP (snapshot_date)
    UNION ALL
    SELECT 'silver', snapshot_date, count(*), count(DISTINCT loan_id), count(*) FILTER (dpd >= 30)
    FROM silver_loans GROUP BY ROLLUP (snapshot_date)
    UNION ALL
    SELECT 'labels', snapshot_date, count(*), count(DISTINCT loan_id), count(*) FILTER (label = 1)
    FROM label_store GROUP BY ROLLUP (snapshot_date)
)
