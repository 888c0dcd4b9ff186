"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables write
to a scratch directory; to keep the tables, call the job in ``plans`` or ``streaming`` directly.

Where a result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query provides a
DuckDB reference implementation using exact integer arithmetic. The tests compare the two.
"""
