"""Ingestion of CSV files uploaded by branches. Each input row holds one file with its own header."""
