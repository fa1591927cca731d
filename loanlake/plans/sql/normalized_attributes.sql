-- Bronze attributes with normalised dates.
-- uses: history_months
SELECT
    nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''),
    try_cast(translate(snapshot_date, './', '--') AS DATE) AS snapshot_date
FROM feature_attributes AS sent
WHERE regexp_full_match(sent.snapshot_date, '\d{4}[-./]\d{1,2}[-./]\d{1,2}')
    AND try_cast(translate(sent.snapshot_date, './', '--') AS DATE) IN (FROM history_months)
