"""Predefined queries: each takes a session and a Parquet table directory and returns a DataFrame.

Queries that also write files use a new directory under ``spark.checkpoint.dir``; call the job in
``staygrade.plans`` directly to set the output path. Queries that can be expressed in SQL are
paired with an equivalent DuckDB statement, and the tests compare the two results.
"""
