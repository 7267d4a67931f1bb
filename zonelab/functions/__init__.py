"""Scalar SQL expression builders, and NumPy helpers that run inside Spark tasks.

Each builder takes and returns Spark SQL expression strings, such as a column name. The same
definition works in ``selectExpr``, ``where``, ``expr`` and the SQL functions registered by
``registry``, and is sent to the JVM in a single call regardless of its length.
"""
