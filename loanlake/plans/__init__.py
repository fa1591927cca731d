"""Definitions of the bronze, silver and gold tables, as DataFrame transformations that perform no writes.

Batch jobs, streams and reports all share these plans, which keeps their results consistent.
"""
