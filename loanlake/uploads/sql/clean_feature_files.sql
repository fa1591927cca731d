-- The cleaned non-key cells of the feature files.
-- uses: cleaned_upload_cells
SELECT file_id, customer_id, snapshot_date, column_name, is_numeric, text_value, number_value
FROM cleaned_upload_cells
WHERE NOT is_key
