-- The number of bank accounts as a whole number.
-- uses: unique_financials
SELECT customer_id, snapshot_date, num_bank_accounts, try_cast(regexp_extract(
    regexp_replace(num_bank_accounts, '[%$, ]', '', 'g'), '^([+-]?\d+)(\.\d*)?$', 1
) AS INTEGER) AS account_count
FROM unique_financials
