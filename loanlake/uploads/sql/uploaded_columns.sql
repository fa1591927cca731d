-- Every header cell of every upload.
-- uses: uploaded_lines
SELECT file_id, feed, generate_subscripts(cells, 1)::INTEGER AS column_index, unnest(cells) AS column_name
FROM uploaded_lines
WHERE line_number = 1
