-- Silver attributes: each customer-month's row that sorts first.
-- uses: cleaned_attributes
SELECT *
FROM cleaned_attributes
QUALIFY row_number() OVER (
    PARTITION BY customer_id, snapshot_date
    ORDER BY full_name, age, occupation, dependents_count, stability_score, tax_ref, device_ref, remarks
) = 1
