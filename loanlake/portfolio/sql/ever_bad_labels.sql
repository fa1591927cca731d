-- Whether each loan was ever bad in its first six months.
-- uses: silver_loans
SELECT loan_id, count(DISTINCT mob)::INTEGER AS mobs_seen, max(dpd) AS worst_dpd,
    min(mob) FILTER (dpd >= 30) AS first_bad_mob,
    CASE WHEN first_bad_mob IS NOT NULL THEN 1 WHEN bool_or(mob = 6) THEN 0 END AS label
FROM silver_loans
WHERE loan_id IS NOT NULL AND mob BETWEEN 1 AND 6
GROUP BY loan_id
