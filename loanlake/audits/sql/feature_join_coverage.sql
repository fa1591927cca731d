-- How many labelled customers find their features each month.
-- uses: customer_labels unique_clickstream unique_attributes unique_financials
WITH present AS (
    SELECT customer_id, snapshot_date, list(feed) AS feeds
    FROM (
        SELECT 'clickstream' AS feed, customer_id, snapshot_date FROM unique_clickstream
        UNION ALL SELECT 'attributes', customer_id, snapshot_date FROM unique_attributes
        UNION ALL SELECT 'financials', customer_id, snapshot_date FROM unique_financials
    )
    GROUP BY ALL
), labelled AS (
    SELECT *,
        nullif(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
            customer_id, '[^\pL\pM\pN\pP\pS\pZ]', '', 'g'),
            '\xC2|\xA0|\xEF\xBB\xBF', ' ', 'g'), ' +', ' ', 'g'), ' '), '_+', '_', 'g'), '_'), '_p$', ''), '')
        AS clean_id
    FROM customer_labels
)
SELECT labelled.snapshot_date, count(*) AS row_count,
    count(*) FILTER ('clickstream' IN direct.feeds) AS with_clickstream,
    count(*) FILTER ('attributes' IN direct.feeds) AS with_attributes,
    count(*) FILTER ('financials' IN direct.feeds) AS with_financials,
    count(*) FILTER (len(direct.feeds) = 3) AS with_all,
    count(*) FILTER (direct.feeds IS NULL) AS with_none,
    count(*) FILTER (direct.feeds IS NULL AND cleaned.feeds IS NOT NULL) AS recoverable
FROM labelled
LEFT JOIN present AS direct USING (customer_id, snapshot_date)
LEFT JOIN present AS cleaned
    ON cleaned.customer_id = clean_id AND cleaned.snapshot_date = labelled.snapshot_date
GROUP BY ALL
