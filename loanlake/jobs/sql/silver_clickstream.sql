-- Silver clickstream of the first year.
-- uses: unique_clickstream
SELECT * FROM unique_clickstream WHERE year(snapshot_date) = 2023
