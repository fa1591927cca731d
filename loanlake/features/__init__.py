"""Features beyond the same-month feature store, and statistics for feature selection."""
