-- Loan rows by the bronze tables that land them. Only the raw one takes spaces or a time of day,
-- and only the normalised one dots and slashes.
-- uses: raw_loans normalized_loans history_months
WITH repaired AS (
    SELECT try_cast(regexp_extract(
            translate(sent.snapshot_date, './', '--'), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS month,
        trunc(try_cast(installment_num AS DOUBLE)) = 6 AS judged,
        try_cast(overdue_amt AS FLOAT)::DOUBLE AS overdue, try_cast(due_amt AS FLOAT)::DOUBLE AS due,
        CASE WHEN overdue > 0 AND due > 0
            THEN month - (month - to_months(ceil(overdue / due)::INTEGER))::DATE END AS dpd
    FROM loan_daily AS sent
    WHERE regexp_matches(sent.snapshot_date, '[./]')
), counts AS (
    SELECT snapshot_date,
        (SELECT count(*) FROM raw_loans WHERE snapshot_date = months.snapshot_date) AS raw,
        (SELECT count(*) FROM normalized_loans WHERE snapshot_date = months.snapshot_date) AS normalized,
        count(month) AS normalized_only,
        count(*) FILTER (judged) AS lost_labels,
        count(*) FILTER (judged AND dpd >= 30) AS lost_defaults
    FROM history_months AS months LEFT JOIN repaired ON month = snapshot_date
    GROUP BY snapshot_date
)
SELECT snapshot_date, normalized - normalized_only AS in_both, raw - in_both AS raw_only,
    normalized_only, lost_labels, lost_defaults
FROM counts
WHERE raw + normalized > 0
