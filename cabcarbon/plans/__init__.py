"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

A query only selects its inputs and delegates to operators, jobs or models. Queries that write
tables take a ``warehouse`` directory, which defaults to a new one under the shared directory. A
job's input tables are built from the data directory, unless the warehouse already has up-to-date
ones.

Where a query can be expressed in SQL, a constant next to it holds a reference implementation in
DuckDB's dialect, not optimized for scale. It serves as documentation, and tests compare the two.
"""
