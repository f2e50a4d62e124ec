"""posada: hotel reservation, billing and service-consumption analytics on Apache Spark.

The package is a set of DataFrame-to-DataFrame operators (``posada.operators``),
typed readers and writers (``posada.sources``), shared column expressions
(``posada.functions``), Structured Streaming jobs (``posada.streaming``) and
jobs that bind a folder of tables to the operators (``posada.plans``).
"""

__version__ = "0.1.0"
