"""Batch jobs that move data through the lake.

Each module defines a job, which takes its inputs and target tables as arguments, followed by
``(spark, data_dir)`` entry points that run it on a data directory in a scratch lake and return the
stored output.
"""
