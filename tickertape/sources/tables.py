"""Reading the stored tables a deployment keeps in one folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``quote_messages`` and ``rule_messages``: messages of the quote topic (``data``) and the
  threshold topic (``config``) in the broker's row layout;
* ``quote_backlog`` and ``rule_backlog``: what both topics deliver after an outage;
* ``threshold_submissions``: raw text submitted from the threshold page;
* ``quote_csv_lines``: raw lines of daily-bar CSV files;
* ``stock_archive``: the relational quote archive.

Reads always apply the declared schema, so column pruning and filter push-down reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.schemas import (ARCHIVE_SCHEMA, CSV_LINE_SCHEMA, MESSAGE_SCHEMA,
                                SUBMISSION_SCHEMA)

_SCHEMAS = {
    "quote_messages": MESSAGE_SCHEMA,
    "rule_messages": MESSAGE_SCHEMA,
    "quote_backlog": MESSAGE_SCHEMA,
    "rule_backlog": MESSAGE_SCHEMA,
    "threshold_submissions": SUBMISSION_SCHEMA,
    "quote_csv_lines": CSV_LINE_SCHEMA,
    "stock_archive": ARCHIVE_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    df = spark.read.parquet(table_path(folder, table))
    schema = _SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_messages")


def rule_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_messages")


def threshold_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "threshold_submissions")


def quote_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_csv_lines")


def stock_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_archive")


def row_count(spark: SparkSession, folder: str, table: str) -> int:
    """Rows of a stored table; Parquet answers this from its footers without reading data."""
    return spark.read.parquet(table_path(folder, table)).count()
