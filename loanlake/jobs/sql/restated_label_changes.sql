-- Labels that the restatements add, remove or flip.
-- uses: label_store upsert_loan_restatements
SELECT *,
    CASE WHEN label_before IS NULL THEN 'added' WHEN label_after IS NULL THEN 'removed'
        ELSE 'flipped' END AS change_type
FROM (SELECT loan_id, snapshot_date, max(label) AS label_before FROM label_store GROUP BY ALL)
FULL JOIN (
    SELECT loan_id, snapshot_date, max(if(dpd >= 30, 1, 0)) AS label_after
    FROM upsert_loan_restatements WHERE mob = 6 GROUP BY ALL
) USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND label_before IS DISTINCT FROM label_after
