"""Batch jobs that write to the data lake.

Each job processes all of its months in one pass per table and overwrites only those months, so reruns
are idempotent.
"""
