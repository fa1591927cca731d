-- What cleaning does to the cells of each feature column.
-- uses: normalized_clickstream normalized_attributes normalized_financials
WITH cells AS (
    SELECT 'clickstream' AS feed, column_name, cell, starts_with(column_name, 'fe_') AS is_numeric
    FROM normalized_clickstream
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT 'attributes', column_name, cell, column_name IN ('age', 'dependents_count', 'stability_score')
    FROM normalized_attributes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT 'financials', column_name, cell,
        column_name NOT IN ('customer_id', 'num_bank_accounts', 'credit_mix', 'loan_types')
    FROM normalized_financials
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
), cleaned AS (
    SELECT *,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            cell, '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
        AS text_value
    FROM cells
), declared AS (
    SELECT 'clickstream' AS feed, column_name FROM (DESCRIBE feature_clickstream)
    UNION ALL SELECT 'attributes', column_name FROM (DESCRIBE feature_attributes)
    UNION ALL SELECT 'financials', column_name FROM (DESCRIBE feature_financials)
)
SELECT feed, column_name, count(is_numeric) AS row_count, row_count - count(cell) AS missing_count,
    count(cell) - count(text_value) AS emptied_count,
    count(*) FILTER (cell <> text_value) AS changed_count,
    count(text_value) FILTER (is_numeric AND try_cast(regexp_extract(
        regexp_replace(text_value, '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE) IS NULL) AS unreadable_count
FROM declared LEFT JOIN cleaned USING (feed, column_name)
WHERE column_name <> 'snapshot_date'
GROUP BY ALL
