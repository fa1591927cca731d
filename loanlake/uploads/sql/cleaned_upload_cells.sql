-- Every cell of every keyed feature line, cleaned.
-- uses: keyed_feature_lines uploaded_columns
SELECT * EXCLUDE (cell), cell AS text_value,
    try_cast(regexp_extract(
        regexp_replace(if(is_numeric, cell, NULL), '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE) AS number_value
FROM (
    SELECT file_id, feed, line_number, snapshot_date, column_name,
        column_index IN (id_index, date_index) AS is_key,
        coalesce(regexp_matches(column_name, CASE feed
            WHEN 'clickstream' THEN '^fe_'
            WHEN 'attributes' THEN '(?i)(age|num|count|score)$'
            ELSE '(?i)(amount|amt|income|expense|spend|balance|ratio|rate|limit|num|count|score)$'
        END), false) AS is_numeric,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            COLUMNS(['customer_id', 'cell']), '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
    FROM (
        SELECT *, cells[column_index] AS cell
        FROM keyed_feature_lines JOIN uploaded_columns USING (file_id, feed)
    )
)
