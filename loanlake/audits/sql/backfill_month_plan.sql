-- The months of each valid request, with their label counts.
-- uses: label_store
SELECT request_id, snapshot_date, count(label) AS label_count,
    if(label_count > 0, 'build', 'skip') AS decision
FROM (
    SELECT request_id, unnest(generate_series(
        date_trunc('month', try_cast(start_date AS DATE)), try_cast(end_date AS DATE), INTERVAL 1 MONTH
    ))::DATE AS snapshot_date
    FROM backfill_requests
    WHERE regexp_full_match(COLUMNS(['start_date', 'end_date']), '\d{4}-\d{1,2}-\d{1,2}')
)
LEFT JOIN label_store USING (snapshot_date)
GROUP BY request_id, snapshot_date
