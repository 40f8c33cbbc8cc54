"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and never modify their input. To write
to a persistent location, use `orderloom.jobs` or the CLI.
"""
