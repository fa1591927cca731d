-- Missing incomes filled by least squares on the logarithms, solved through residuals.
-- uses: unique_financials
WITH logs AS (
    SELECT *, ln(CASE WHEN annual_income > 0 THEN annual_income END) AS y,
        ln(CASE WHEN monthly_expense > 0 THEN monthly_expense END) AS u,
        ln(CASE WHEN credit_limit > 0 THEN credit_limit END) AS v
    FROM unique_financials
), training AS (
    SELECT y, u, v, v - u * regr_slope(v, u) OVER () AS v_alone, u - v * regr_slope(u, v) OVER () AS u_alone
    FROM logs
    WHERE y + u + v IS NOT NULL
), fit AS (
    SELECT regr_slope(y, u_alone) AS u_weight, regr_slope(y, v_alone) AS v_weight,
        avg(y) - u_weight * avg(u) - v_weight * avg(v) AS intercept
    FROM training
)
SELECT customer_id, snapshot_date,
    coalesce(annual_income, exp(intercept + u_weight * u + v_weight * v)) AS income_filled,
    annual_income IS NULL AND income_filled IS NOT NULL AS is_estimated
FROM logs CROSS JOIN fit
