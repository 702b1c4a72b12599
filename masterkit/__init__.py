"""masterkit: turn recurring public data releases into clean master tables with history, on Spark.

The library is a set of DataFrame -> DataFrame functions (``functions``, ``operators``), readers and writers
(``sources``), a restartable feed ingest (``streaming``) and ready-made jobs for provider, drug, device and
vocabulary releases (``plans``).
"""

__version__ = "0.1.0"
