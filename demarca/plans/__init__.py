"""Jobs and reports run by the release team.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
