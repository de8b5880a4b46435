"""Structured Streaming jobs that incrementally update stored tables.

The sinks in `sinks` accept any streaming DataFrame, such as a file source or a message topic.
The jobs in `jobs` feed them by replaying a stored table, which is how a store is backfilled.
"""
