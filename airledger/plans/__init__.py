"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs only wire stored tables and default parameters to the transformation functions. Jobs that
write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
