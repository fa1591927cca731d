-- Each feature line's keys and the headers they came under.
-- uses: keyed_feature_lines
SELECT file_id, feed, customer_id, snapshot_date,
    names[id_index] AS id_header, names[date_index] AS date_header
FROM keyed_feature_lines
