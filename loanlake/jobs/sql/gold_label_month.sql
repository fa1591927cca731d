-- One month of the label store.
-- uses: label_store
SELECT * FROM label_store WHERE snapshot_date = DATE '2024-12-01'
