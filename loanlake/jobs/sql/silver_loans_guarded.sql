-- Silver loans of both years, nulls kept.
-- uses: silver_loans
SELECT * FROM silver_loans
