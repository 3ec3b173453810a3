"""Declared schemas. Nothing in this package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of a quote message, spelled as the producers write them (keys are case-sensitive).
QUOTE_FIELDS = ["date", "open", "high", "low", "close", "adjClose", "volume", "name"]
QUOTE_PRICE_FIELDS = ["open", "high", "low", "close", "adjClose"]

# Field names of a threshold rule message.
RULE_FIELDS = ["name", "priceTypeConfig", "conditionConfig", "priceConfig", "timestampConfig"]

# Header line of a daily-bar CSV file.
CSV_HEADER = "date,open,high,low,close,adjClose,volume"
CSV_FIELDS = CSV_HEADER.split(",")

# The decoded, flat quote.
QUOTE_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjClose", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("name", T.StringType()),
])

# The decoded rule.
RULE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("priceTypeConfig", T.StringType()),
    T.StructField("conditionConfig", T.StringType()),
    T.StructField("priceConfig", T.DoubleType()),
    T.StructField("timestampConfig", T.TimestampType()),
])

# A message in the broker's row layout (the same layout Spark's Kafka source produces).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ARCHIVE_PRICE = T.DecimalType(10, 6)
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", ARCHIVE_PRICE),
    T.StructField("high", ARCHIVE_PRICE),
    T.StructField("low", ARCHIVE_PRICE),
    T.StructField("close", ARCHIVE_PRICE),
    T.StructField("adjclose", ARCHIVE_PRICE),
    T.StructField("volume", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

QUOTE_TOPIC = "data"
RULE_TOPIC = "config"
