-- Silver financials: each customer-month's row that sorts first.
-- uses: cleaned_financials
SELECT *
FROM cleaned_financials
QUALIFY row_number() OVER (
    PARTITION BY customer_id, snapshot_date
    ORDER BY annual_income, monthly_expense, credit_limit, debt_amt, savings_balance, interest_rate,
        utilization_ratio, late_payment_count, bureau_score, num_bank_accounts, payment_of_min_amount,
        credit_mix, loan_types
) = 1
