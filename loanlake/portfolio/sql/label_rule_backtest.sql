-- Each rule's flags against the final outcome of completed loans.
-- uses: silver_loans
WITH completed AS (
    SELECT * FROM silver_loans WHERE loan_start_date < DATE '2024-01-01'
), judged AS (
    SELECT rule_id, early.loan_id, count(*) FILTER (early.dpd >= min_dpd) > 0 AS flagged,
        count(*) FILTER (ending.dpd >= 30) > 0 AS bad
    FROM label_rules
    JOIN completed AS early ON early.mob = label_mob
    JOIN completed AS ending ON ending.loan_id = early.loan_id AND ending.mob = 10
    GROUP BY ALL
)
SELECT rule_id,
    count(*) FILTER (flagged AND bad) AS true_pos, count(*) FILTER (flagged AND NOT bad) AS false_pos,
    count(*) FILTER (NOT flagged AND bad) AS false_neg, count(*) FILTER (NOT flagged AND NOT bad) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
FROM label_rules LEFT JOIN judged USING (rule_id)
GROUP BY rule_id
