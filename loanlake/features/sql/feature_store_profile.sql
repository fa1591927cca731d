-- Monthly statistics of each numeric column of the feature store.
-- uses: feature_store
SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_value
FROM feature_store
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (
    customer_id, snapshot_date, label_def, full_name, occupation, tax_ref, device_ref, remarks,
    num_bank_accounts, credit_mix, loan_types))))
GROUP BY ALL
