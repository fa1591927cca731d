-- Loan snapshots and restatements whose date, as sent, is midnight at the start of a kept month.
-- uses: history_months
SELECT *
FROM (
    SELECT * REPLACE (try_cast(regexp_extract(
        snapshot_date, '^\s*(\d{4}-\d{1,2}-\d{1,2})([ T]0{1,2}:0{1,2}(:0{1,2}(\.0*)?)?Z?)?\s*$', 1
    ) AS DATE) AS snapshot_date)
    FROM (
        SELECT nullif(COLUMNS(* EXCLUDE (restatement_id, received_at)), ''), restatement_id, received_at
        FROM (FROM loan_daily UNION ALL BY NAME FROM loan_restatements)
    )
)
WHERE snapshot_date IN (FROM history_months)
