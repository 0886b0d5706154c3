"""Predefined queries over a directory of back-office input tables.

Each takes ``(spark, data_dir)`` and returns a flat DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``; call ``recordflow.jobs`` directly to choose the location. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL that the tests compare against.
"""
