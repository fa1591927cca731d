"""Column expressions for cleaning and casting raw values.

All use built-in Spark functions. Invalid values return null instead of raising an error, whether or not
ANSI mode is enabled.
"""
