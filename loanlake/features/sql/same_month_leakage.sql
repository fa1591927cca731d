-- Each risk feature's Gini coefficient at two times, from the Mann-Whitney rank sum.
-- uses: application_time_features feature_store
WITH cells AS (
    UNPIVOT (
        SELECT early, label, COLUMNS('^fe_|^stability_score|_rate$|_ratio$|^late_payment|^bureau')
        FROM (
            SELECT true AS early, * FROM application_time_features
            UNION ALL BY NAME
            SELECT false AS early, * FROM feature_store
        )
    ) ON COLUMNS(* EXCLUDE (early, label)) INTO NAME feature_name VALUE value
), ginis AS (
    SELECT early, feature_name, sum(label) AS bads, count(*) - bads AS goods,
        abs(2 * (sum(label * midrank) - bads * (bads + 1) / 2) / nullif(bads * goods, 0) - 1) AS gini
    FROM (
        SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS midrank
        FROM cells
        WINDOW by_value AS (PARTITION BY early, feature_name ORDER BY value)
    )
    GROUP BY early, feature_name
)
SELECT feature_name, max(gini) FILTER (early) AS gini_at_application,
    max(gini) FILTER (NOT early) AS gini_at_label, gini_at_label - gini_at_application AS gini_gain
FROM ginis
GROUP BY feature_name
