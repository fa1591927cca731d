-- One month of the feature store.
-- uses: feature_store
SELECT * FROM feature_store WHERE snapshot_date = DATE '2023-12-01'
