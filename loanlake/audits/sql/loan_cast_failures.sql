-- Missing and unreadable loan cells by month and column.
-- uses: raw_loans
SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    count(cell) FILTER (NOT readable) AS unreadable_count,
    min(cell) FILTER (NOT readable) AS smallest_unreadable
FROM (
    SELECT *, CASE column_name
        WHEN 'loan_start_date' THEN
            try_cast(regexp_extract(cell, '^\s*(\d{4}-\d{1,2}-\d{1,2})([ T].*)?\s*$', 1) AS DATE) IS NOT NULL
        ELSE regexp_full_match(cell, '\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*') END AS readable
    FROM raw_loans UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance))
)
GROUP BY ALL
