-- Each upload's header against the columns of its feed's table.
-- uses: uploaded_columns
WITH declared AS (
    SELECT feed, unnest(names) AS name, generate_subscripts(names, 1) AS declared_at
    FROM (
        SELECT 'loans' AS feed, list(column_name) AS names FROM (DESCRIBE loan_daily)
        UNION ALL SELECT 'clickstream', list(column_name) FROM (DESCRIBE feature_clickstream)
        UNION ALL SELECT 'attributes', list(column_name) FROM (DESCRIBE feature_attributes)
        UNION ALL SELECT 'financials', list(column_name) FROM (DESCRIBE feature_financials)
    )
), sent AS (
    SELECT file_id, feed, lower(column_name) AS name, min(column_index) AS sent_at
    FROM uploaded_columns GROUP BY ALL
), compared AS (
    SELECT *, feed <> 'loans' AND name IN (SELECT name FROM declared WHERE feed <> 'loans') AS taken
    FROM (SELECT file_id, feed, name, declared_at FROM feed_files JOIN declared USING (feed))
    FULL JOIN sent USING (file_id, feed, name)
    WHERE feed IN (SELECT feed FROM declared)
)
SELECT file_id, feed,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (sent_at IS NULL), '') AS missing_columns,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (declared_at IS NULL), '') AS extra_columns,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (declared_at IS NULL AND taken), '')
        AS colliding_columns,
    list(name ORDER BY sent_at) FILTER (sent_at + declared_at IS NOT NULL) IS DISTINCT FROM
        list(name ORDER BY declared_at) FILTER (sent_at + declared_at IS NOT NULL) AS reordered
FROM compared
GROUP BY ALL
