-- Each labelled loan with its borrower's latest features on or before its start.
-- uses: loan_month_panel unique_clickstream unique_attributes unique_financials
WITH labelled AS (
    SELECT loan_id, customer_id, loan_start_date, if(dpd >= 30, 1, 0) AS label
    FROM loan_month_panel
    WHERE mob = 6
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1
)
SELECT labelled.*,
    c.snapshot_date AS clickstream_date, c.* EXCLUDE (customer_id, snapshot_date),
    fe_1 + fe_2 + fe_3 + fe_4 + fe_5 + fe_6 + fe_7 + fe_8 + fe_9 + fe_10 AS click_sum,
    a.snapshot_date AS attributes_date, a.* EXCLUDE (customer_id, snapshot_date),
    f.snapshot_date AS financials_date, f.* EXCLUDE (customer_id, snapshot_date),
    annual_income / nullif(click_sum, 0) AS income_per_click
FROM labelled
ASOF LEFT JOIN unique_clickstream AS c
    ON labelled.customer_id = c.customer_id AND loan_start_date >= c.snapshot_date
ASOF LEFT JOIN unique_attributes AS a
    ON labelled.customer_id = a.customer_id AND loan_start_date >= a.snapshot_date
ASOF LEFT JOIN unique_financials AS f
    ON labelled.customer_id = f.customer_id AND loan_start_date >= f.snapshot_date
