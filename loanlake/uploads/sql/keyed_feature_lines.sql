-- The data lines of the feature files in which both keys are found.
-- uses: uploaded_lines
WITH headers AS (
    SELECT file_id, cells AS names, [lower(name) FOR name IN cells] AS lowered,
        coalesce(list_position(cells, 'Customer_ID'), list_position(cells, 'customer_id'),
            list_position(cells, 'CustomerId'), list_position(cells, 'customerId'),
            list_position(lowered, 'customer_id')) AS id_index,
        coalesce(list_position(cells, 'snapshot_date'), list_position(cells, 'Snapshot_Date'),
            list_position(cells, 'date'), list_position(cells, 'Date'),
            list_position(lowered, 'snapshot_date')) AS date_index
    FROM uploaded_lines
    WHERE feed IN ('clickstream', 'attributes', 'financials') AND line_number = 1
)
SELECT *, cells[id_index] AS customer_id,
    try_cast(regexp_extract(
        cells[date_index], '^\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}$') AS DATE) AS snapshot_date
FROM uploaded_lines JOIN headers USING (file_id)
WHERE line_number > 1 AND id_index IS NOT NULL AND date_index IS NOT NULL
