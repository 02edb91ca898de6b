"""Entry points for all jobs and reports, each taking a SparkSession and a directory of input tables.

Each returns a DataFrame with hashes encoded as lowercase hex. Queries that publish tables write to a new directory
under `spark.checkpoint.dir`; to choose the output location, call the jobs in `plans` and `streaming` directly.
"""
