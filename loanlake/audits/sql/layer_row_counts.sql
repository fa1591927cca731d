-- Rows per table and month, and per table.
-- uses: raw_loans feature_store
SELECT job_name, snapshot_date, count(present) AS row_count
FROM (
    SELECT 'bronze_loans_raw' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN raw_loans AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'bronze_clickstream' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN normalized_clickstream AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'bronze_attributes' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN normalized_attributes AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'bronze_financials' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN normalized_financials AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'silver_loans_guarded' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN silver_loans AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'silver_clickstream' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN unique_clickstream AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'silver_attributes' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN unique_attributes AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'silver_financials' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN unique_financials AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'label_store_backfill' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN label_store AS stored USING (snapshot_date)
    UNION ALL
    SELECT 'feature_store_backfill' AS job_name, snapshot_date, stored.snapshot_date AS present
    FROM history_months LEFT JOIN feature_store AS stored USING (snapshot_date)
)
GROUP BY job_name, ROLLUP (snapshot_date)
