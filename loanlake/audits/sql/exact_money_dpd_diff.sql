-- Rows whose missed instalments differ between exact money and 32-bit floats.
-- uses: raw_loans
SELECT loan_id, snapshot_date, due_text::DECIMAL(18, 2) AS due_amt,
    overdue_text::DECIMAL(18, 2) AS overdue_amt,
    ((((overdue_amt + due_amt) * 100)::BIGINT - 1) // (due_amt * 100)::BIGINT)::INTEGER AS missed_exact,
    ceil(overdue_text::FLOAT::DOUBLE / due_text::FLOAT::DOUBLE)::INTEGER AS missed_float,
    (snapshot_date - (snapshot_date - to_months(missed_exact))::DATE)::INTEGER AS dpd_exact,
    (snapshot_date - (snapshot_date - to_months(missed_float))::DATE)::INTEGER AS dpd_float
FROM (
    SELECT loan_id, snapshot_date,
        CASE WHEN try_cast(COLUMNS('_text$') AS DECIMAL(18, 2)) > 0 THEN COLUMNS('_text$') END
    FROM (
        SELECT loan_id, snapshot_date, regexp_extract(
            COLUMNS('^(due|overdue)_amt$'), '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1
        ) AS "\1_text"
        FROM raw_loans
    )
)
WHERE missed_exact <> missed_float
