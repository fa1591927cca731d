-- Every bronze financials row, cleaned and typed.
-- uses: normalized_financials
SELECT
    customer_id,
    try_cast(regexp_extract(
        regexp_replace(COLUMNS('(income|expense|limit|amt|balance|rate|ratio|count|score)$'), '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE),
    num_bank_accounts,
    try_cast(regexp_extract(
        regexp_replace(payment_of_min_amount, '[%$, ]', '', 'g'),
        '^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$') AS DOUBLE) AS payment_of_min_amount,
    credit_mix, loan_types,
    snapshot_date
FROM (
    SELECT snapshot_date,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            COLUMNS(* EXCLUDE (snapshot_date)), '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
    FROM normalized_financials
)
