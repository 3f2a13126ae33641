"""End-to-end jobs.

Each job takes a Spark session and the input data directory, and returns its result. Jobs that also write tables or
files put them under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
