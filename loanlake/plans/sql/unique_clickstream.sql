-- Silver clickstream: each customer-month's row that sorts first.
-- uses: cleaned_clickstream
SELECT *
FROM cleaned_clickstream
QUALIFY row_number() OVER (
    PARTITION BY customer_id, snapshot_date
    ORDER BY fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10
) = 1
