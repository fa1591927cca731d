-- Every bronze attributes row, cleaned and typed.
-- uses: normalized_attributes
SELECT
    customer_id, full_name,
    try_cast(regexp_extract(
        regexp_replace(age, '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE) AS age,
    occupation,
    try_cast(regexp_extract(
        regexp_replace(COLUMNS(['dependents_count', 'stability_score']), '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE),
    tax_ref, device_ref, remarks,
    snapshot_date
FROM (
    SELECT snapshot_date,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            COLUMNS(* EXCLUDE (snapshot_date)), '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
    FROM normalized_attributes
)
