"""Named queries: each takes ``(spark, folder)`` and returns a lazy DataFrame.

``folder`` holds the tables as ``<table>.parquet``. Nothing runs until the
caller writes, counts or collects the result.
"""
