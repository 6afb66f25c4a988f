"""Built-in jobs that run on a folder of exports. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write tables do so in a new warehouse under ``spark.checkpoint.dir``. The ``sql`` folder contains reference
implementations in plain DuckDB SQL, which the tests compare the results against.
"""
