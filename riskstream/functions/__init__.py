"""Column expressions composed from built-in Spark functions.

Column arguments are column names or SQL expression strings. Data values are always passed as
literals and never interpolated into SQL. All expressions are independent of the session
time zone.
"""
