"""chirpflow: ingest and analyse streams of short social posts with PySpark.

Sub-packages: ``functions`` (column builders), ``operators`` (DataFrame
transformations), ``sources`` (tables, topics, written stores), ``streaming``
(Structured Streaming jobs) and ``plans`` (ready-made jobs over a folder of
tables).
"""

__version__ = "0.1.0"
