-- Silver attributes of the first year.
-- uses: unique_attributes
SELECT * FROM unique_attributes WHERE year(snapshot_date) = 2023
