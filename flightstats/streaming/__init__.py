"""Structured Streaming versions of the cleaning, quarantine and counting jobs.

Streams read the stored tables as file streams and write Parquet file
sinks, whose commit log together with the query checkpoint gives
exactly-once output across restarts.  Running counts are kept in
checkpointed per-key state; every micro-batch appends the changed totals
to a change table, and the current totals are the latest change per key.
"""
