-- The first day of any month of any year.
SELECT month::DATE AS snapshot_date
FROM generate_series(DATE '0001-01-01', DATE '9999-12-01', INTERVAL 1 MONTH) AS months(month)
