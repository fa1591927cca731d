"""Data quality audits for reconciling and validating backfills across the lake's layers."""
