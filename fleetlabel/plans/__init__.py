"""End-to-end jobs.  Each public job takes ``(spark, root)`` where ``root`` is a folder holding
one Parquet file per input table (``<root>/<table>.parquet``), and returns a DataFrame."""
