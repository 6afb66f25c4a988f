"""Scalar functions composed entirely of Spark built-ins.

Each takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``, ``expr`` or plain SQL.
This sends a wide projection to the JVM in a single call instead of one call per operator.
"""
