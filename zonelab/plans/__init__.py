"""Batch jobs. Each reads tables from a data directory and returns its result as a DataFrame.

A job is called as ``job(spark, data_dir)``. Jobs that publish tables or documents also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, ``sql/<job>.sql`` holds the reference query that the
tests compare the job against.
"""
