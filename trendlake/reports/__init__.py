"""Reports on the lake's tables.

Each report is a DataFrame transformation, followed by a ``(spark, data_dir)`` entry point that runs
it on a data directory. The ``.sql`` file named after the entry point holds the equivalent query.
"""
