-- Each customer's label with the features of the same month.
-- uses: customer_labels unique_clickstream unique_attributes unique_financials
SELECT *, annual_income / nullif(click_sum, 0) AS income_per_click
FROM customer_labels
LEFT JOIN (
    SELECT *, fe_1 + fe_2 + fe_3 + fe_4 + fe_5 + fe_6 + fe_7 + fe_8 + fe_9 + fe_10 AS click_sum
    FROM unique_clickstream
) USING (customer_id, snapshot_date)
LEFT JOIN unique_attributes USING (customer_id, snapshot_date)
LEFT JOIN unique_financials USING (customer_id, snapshot_date)
