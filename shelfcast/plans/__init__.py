"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables use ``output_dir``, which defaults to a new directory under the cluster's
shared directory. The ``sql`` package holds reference queries for the jobs with exact results.
"""
