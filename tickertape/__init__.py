"""Market-data analytics on Spark: price indicators, threshold alerts and quote ingest.

The package is a set of DataFrame-to-DataFrame operators (``operators``), scalar column
builders (``functions``), readers and writers (``sources``), batch jobs over a folder of
tables (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
