"""Spark job definitions.

Each entry point takes ``(spark, data_dir)`` and reads the tables in that directory. The logic lives in
an accompanying DataFrame transformation, which accepts input from any source. Jobs that write
tables take an ``output_dir``, defaulting to temporary storage that lasts for the session.
"""
