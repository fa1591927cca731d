-- Each clickstream line's sum over its own file's measures.
-- uses: cleaned_upload_cells
SELECT file_id, customer_id, snapshot_date, count_if(is_numeric)::INTEGER AS measure_count,
    CASE WHEN count(number_value) = measure_count THEN sum(number_value) END AS click_sum
FROM cleaned_upload_cells
WHERE feed = 'clickstream'
GROUP BY file_id, line_number, customer_id, snapshot_date
