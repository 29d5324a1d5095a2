"""Ready-made queries. Each takes a session and a folder of tables, and returns a DataFrame.

A query that runs a job does so in a trial warehouse, so the given folder is never changed. Beside a
query stands, where SQL can say it, a plain DuckDB statement of the same result, which the tests
compare it with.
"""
