-- The columns of the two gold stores, with their types and filled cells.
-- uses: label_store feature_store
WITH described AS (
    SELECT 'label_store' AS table_name, row_number() OVER () AS column_index, column_name, column_type,
        (SELECT count(*) FROM label_store) AS row_count
    FROM (DESCRIBE label_store)
    UNION ALL
    SELECT 'feature_store', row_number() OVER (), column_name, column_type, (SELECT count(*) FROM feature_store)
    FROM (DESCRIBE feature_store)
), filled AS (
    SELECT 'label_store' AS table_name, name AS column_name, value AS filled_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM label_store) ON COLUMNS(*))
    UNION ALL
    SELECT 'feature_store', name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM feature_store) ON COLUMNS(*))
)
SELECT table_name, column_index::INTEGER AS column_index, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
        AS column_type,
    row_count, filled_count
FROM described JOIN filled USING (table_name, column_name)
