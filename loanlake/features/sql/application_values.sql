-- The label and the risk features of each labelled loan, in long form.
-- uses: application_time_features
SELECT loan_id, outcome, name, value
FROM (SELECT * REPLACE (label::DOUBLE AS label), label AS outcome FROM application_time_features)
UNPIVOT INCLUDE NULLS (
    value FOR name IN (label, fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10,
        stability_score, interest_rate, utilization_ratio, late_payment_count, bureau_score)
)
