"""Spark jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write files publish them under ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. They log their outputs and other metrics to the ``shelfcast`` logger.
"""
