"""End-to-end jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that also write tables, reports or models take ``out_dir``. Some jobs have a reference SQL
query stored alongside them, which the tests compare their results against.
"""
