"""Flight punctuality analytics on Spark.

The package turns monthly airline on-time files into a typed flights table
and answers ranking, rate, time-series, network and data-quality questions
over it.  Every job is a composition of DataFrame operations, so Catalyst
plans the scans, shuffles and aggregations.

Layout:

* ``functions``  column expressions (missing values, unquoting, typing)
* ``sources``    readers and writers for tables and delimited text
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete jobs taking ``(spark, source)``
* ``streaming``  Structured Streaming versions of the batch jobs
"""

__version__ = "0.1.0"
