"""driftway: schemaless JSON files to typed, evolving tables on Apache Spark.

Modules: ``functions`` (column expressions), ``sources`` (tables, landed
objects), ``operators`` (DataFrame operators), ``plans`` (jobs that write),
``streaming`` (Structured Streaming jobs), ``specs`` (entity rules) and
``jobs`` (one function per job, taking a session and a folder of tables).
"""

__version__ = "0.1.0"
