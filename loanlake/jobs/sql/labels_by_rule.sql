-- The labels of every distinct rule.
-- uses: silver_loans
SELECT loan_id, customer_id, if(dpd >= min_dpd, 1, 0) AS label,
    min_dpd || 'dpd_' || label_mob || 'mob' AS label_def, snapshot_date
FROM silver_loans
JOIN (SELECT DISTINCT min_dpd, label_mob FROM label_rules) ON mob = label_mob
