"""Streaming jobs that incrementally update tables as files arrive.

Each ``start_`` function takes a streaming DataFrame, its target tables and a :class:`StreamRun`,
and returns the running query. Rows may arrive weeks late and duplicates may arrive at any time, so
no watermarks are used: results do not depend on arrival order, batching or restarts.
"""
