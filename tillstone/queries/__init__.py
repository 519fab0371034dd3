"""Built-in jobs that run on a folder of input tables.

Each job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write use a new
store in the shared scratch folder, so they can run at any time without affecting a production store. The
``*_sql`` modules hold independent reference implementations in DuckDB SQL; the tests compare the results.
"""
