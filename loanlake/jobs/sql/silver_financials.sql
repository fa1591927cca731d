-- Silver financials of the first year.
-- uses: unique_financials
SELECT * FROM unique_financials WHERE year(snapshot_date) = 2023
