-- The population stability index of each risk feature in each month of 2024 against 2023.
-- uses: unique_clickstream unique_attributes unique_financials
WITH cells AS (
    SELECT snapshot_date, feature_name, value
    FROM unique_clickstream UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS('^fe_')))
    UNION ALL
    SELECT snapshot_date, 'stability_score', stability_score FROM unique_attributes
    UNION ALL
    SELECT snapshot_date, feature_name, value
    FROM unique_financials UNPIVOT INCLUDE NULLS (
        value FOR feature_name IN (interest_rate, utilization_ratio, late_payment_count, bureau_score))
), binned AS (
    SELECT *, CASE WHEN value IS NULL THEN 10 ELSE least(9, 10 * (
        count(baseline) OVER (PARTITION BY feature_name ORDER BY value)
        - count(baseline) OVER (PARTITION BY feature_name, value)
    ) // count(baseline) OVER (PARTITION BY feature_name)) END AS bin
    FROM (SELECT *, CASE WHEN year(snapshot_date) = 2023 THEN value END AS baseline FROM cells)
    QUALIFY count(baseline) OVER (PARTITION BY feature_name) > 0
), shares AS (
    SELECT feature_name, CASE WHEN year(snapshot_date) = 2024 THEN snapshot_date END AS month, slot,
        count(*) AS row_count, greatest(avg((bin = slot)::INTEGER), 0.0001) AS share
    FROM binned CROSS JOIN range(11) AS slots(slot)
    GROUP BY ALL
)
SELECT feature_name, a.month AS snapshot_date, a.row_count,
    sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM shares AS a JOIN shares AS e USING (feature_name, slot)
WHERE a.month IS NOT NULL AND e.month IS NULL
GROUP BY ALL
