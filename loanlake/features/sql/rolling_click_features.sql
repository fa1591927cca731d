-- Each month's click sum against the customer's two calendar months before.
-- uses: unique_clickstream
WITH sums AS (
    SELECT customer_id, snapshot_date,
        fe_1 + fe_2 + fe_3 + fe_4 + fe_5 + fe_6 + fe_7 + fe_8 + fe_9 + fe_10 AS click_sum
    FROM unique_clickstream
)
SELECT this.*,
    this.click_sum - max(recent.click_sum)
        FILTER (recent.snapshot_date = this.snapshot_date - INTERVAL 1 MONTH) AS click_change,
    count(recent.click_sum)::INTEGER AS months_3m, avg(recent.click_sum) AS mean_3m,
    max(recent.click_sum) AS max_3m
FROM sums AS this
JOIN sums AS recent ON recent.customer_id = this.customer_id
    AND recent.snapshot_date BETWEEN this.snapshot_date - INTERVAL 2 MONTH AND this.snapshot_date
GROUP BY this.customer_id, this.snapshot_date, this.click_sum
