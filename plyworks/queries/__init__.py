"""Predefined queries over a directory of landed tables. Each takes `(spark, data_dir)` and returns a DataFrame.

They run the operators and jobs on the tables in `plyworks.sources.tables` with default settings. Queries
that write output use a new directory under `spark.checkpoint.dir` and return the data read back from it.

The `*_sql` modules provide equivalent DuckDB SQL for the queries that can be expressed in SQL.
"""
