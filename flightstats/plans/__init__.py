"""Complete jobs.  Each takes ``(spark, source)`` where ``source`` is a folder
of stored tables, plus keyword parameters with the documented defaults, and
returns a DataFrame; writing is left to the caller or the ``sources`` writers.
"""
