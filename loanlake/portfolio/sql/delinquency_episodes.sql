-- Each loan's runs of consecutive months in arrears.
-- uses: loan_month_panel
WITH marked AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date)
        IS DISTINCT FROM (snapshot_date - INTERVAL 1 MONTH)::DATE AS opens
    FROM loan_month_panel
    WHERE overdue_amt > 0
), spells AS (
    SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
        count(*)::INTEGER AS month_count, max(dpd) AS worst_dpd, max(overdue_amt) AS peak_overdue
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS spell FROM marked)
    GROUP BY loan_id, spell
)
SELECT spells.*, coalesce(later.overdue_amt <= 0, false) AS cured
FROM spells
LEFT JOIN loan_month_panel AS later
    ON later.loan_id = spells.loan_id AND later.snapshot_date = last_month + INTERVAL 1 MONTH
