-- Customer-months with several cleaned rows, and the columns in which these differ.
-- uses: cleaned_clickstream cleaned_attributes cleaned_financials
SELECT 'clickstream' AS feed, customer_id, snapshot_date, row_count, version_count,
    concat_ws(',', *COLUMNS(* EXCLUDE (customer_id, snapshot_date, row_count, version_count)))
        AS differing_columns
FROM (
    SELECT customer_id, snapshot_date, count(*) AS row_count, count(DISTINCT whole) AS version_count,
        CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE (customer_id, snapshot_date))]) > 1
            THEN any_value(alias(COLUMNS(* EXCLUDE (customer_id, snapshot_date)))) END
    FROM cleaned_clickstream AS whole GROUP BY customer_id, snapshot_date HAVING count(*) > 1
)
UNION ALL
SELECT 'attributes' AS feed, customer_id, snapshot_date, row_count, version_count,
    concat_ws(',', *COLUMNS(* EXCLUDE (customer_id, snapshot_date, row_count, version_count)))
        AS differing_columns
FROM (
    SELECT customer_id, snapshot_date, count(*) AS row_count, count(DISTINCT whole) AS version_count,
        CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE (customer_id, snapshot_date))]) > 1
            THEN any_value(alias(COLUMNS(* EXCLUDE (customer_id, snapshot_date)))) END
    FROM cleaned_attributes AS whole GROUP BY customer_id, snapshot_date HAVING count(*) > 1
)
UNION ALL
SELECT 'financials' AS feed, customer_id, snapshot_date, row_count, version_count,
    concat_ws(',', *COLUMNS(* EXCLUDE (customer_id, snapshot_date, row_count, version_count)))
        AS differing_columns
FROM (
    SELECT customer_id, snapshot_date, count(*) AS row_count, count(DISTINCT whole) AS version_count,
        CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE (customer_id, snapshot_date))]) > 1
            THEN any_value(alias(COLUMNS(* EXCLUDE (customer_id, snapshot_date)))) END
    FROM cleaned_financials AS whole GROUP BY customer_id, snapshot_date HAVING count(*) > 1
)
