-- The first type that fits all cells of each uploaded column.
-- uses: uploaded_lines uploaded_columns
WITH filled AS (
    SELECT file_id, column_index, cells[column_index] AS cell, regexp_full_match(cell, '[+-]?\d+') AS whole
    FROM uploaded_columns JOIN uploaded_lines USING (file_id)
    WHERE line_number > 1 AND cell IS NOT NULL
)
SELECT file_id, column_index, feed, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[ \t]*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[ \t]*'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL)
            THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM uploaded_columns LEFT JOIN filled USING (file_id, column_index)
GROUP BY ALL
