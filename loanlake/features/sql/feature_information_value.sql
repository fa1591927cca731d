-- Weight of evidence per decile, and information value, of each risk feature.
-- uses: application_values
WITH binned AS (
    SELECT name AS feature_name, outcome, CASE WHEN value IS NULL THEN 0
        ELSE 1 + 10 * (rank() OVER (PARTITION BY name ORDER BY value) - 1)
            // count(value) OVER (PARTITION BY name) END::INTEGER AS bin
    FROM application_values
    WHERE name <> 'label'
), shares AS (
    SELECT feature_name, bin, count(*) FILTER (outcome = 0) AS good_count,
        count(*) FILTER (outcome = 1) AS bad_count,
        (good_count + 0.5) / nullif(sum(good_count) OVER (PARTITION BY feature_name), 0) AS g,
        (bad_count + 0.5) / nullif(sum(bad_count) OVER (PARTITION BY feature_name), 0) AS b
    FROM binned
    GROUP BY feature_name, bin
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature_name) AS information_value
FROM shares
