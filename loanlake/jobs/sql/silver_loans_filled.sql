-- Silver loans of the first year, missing numbers filled.
-- uses: filled_loans
SELECT * FROM filled_loans WHERE year(snapshot_date) = 2023
