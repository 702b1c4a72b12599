"""Ready-made jobs for provider, drug, device and vocabulary releases, built from the generic operators.

Each module has library functions (DataFrames in, DataFrames out) and ``*_job(spark, root)`` functions that read
the release tables from the folder ``root`` (``<root>/<table>.parquet``), run the job, write what it writes under a
fresh folder beneath the session's shared checkpoint location, and return the result.
"""
