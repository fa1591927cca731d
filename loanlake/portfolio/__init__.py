"""Credit-risk reports on the silver loan table."""
