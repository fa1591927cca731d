-- Source rows that fall into no month, by feed and date text.
SELECT feed, raw_date,
    CASE WHEN raw_date IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unreadable'
        WHEN year(parsed) NOT IN (2023, 2024) THEN 'out_of_range'
        WHEN day(parsed) <> 1 THEN 'not_month_start' END AS reason,
    count(*) AS row_count
FROM (
    SELECT feed, nullif(snapshot_date, '') AS raw_date,
        try_cast(regexp_extract(translate(raw_date, './', '--'), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS parsed
    FROM (
        SELECT 'loans' AS feed, snapshot_date FROM loan_daily
        UNION ALL SELECT 'clickstream', snapshot_date FROM feature_clickstream
        UNION ALL SELECT 'attributes', snapshot_date FROM feature_attributes
        UNION ALL SELECT 'financials', snapshot_date FROM feature_financials
    )
)
WHERE reason IS NOT NULL
GROUP BY ALL
