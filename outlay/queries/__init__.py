"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables described in the README. A query that runs a job creates
a new store for it in the cluster's shared directory and returns the job's output.

Each query with an exact result has a corresponding ``..._SQL`` constant: a reference implementation
in plain DuckDB SQL, not optimized for scale. The tests compare the two results.
"""
