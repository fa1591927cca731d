-- Every bronze clickstream row, cleaned and typed.
-- uses: normalized_clickstream
SELECT
    customer_id,
    try_cast(regexp_extract(
        regexp_replace(COLUMNS('^fe_'), '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE),
    snapshot_date
FROM (
    SELECT snapshot_date,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            COLUMNS(* EXCLUDE (snapshot_date)), '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
    FROM normalized_clickstream
)
