"""Helpers the text operators share: tables and UTF-8 texts in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.sources.tables import table_path

# Characters that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
# ``bytes.split()`` and ``bytes.strip()`` use exactly this set, and ``bytes.lower()`` changes
# only A-Z, so the operators work on UTF-8 bytes.
WHITE_SPACE = b" \t\n\v\f\r"


def read_texts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One stored text table of a folder, as it is."""
    return spark.read.parquet(table_path(folder, table))


def in_written_order(df: DataFrame) -> DataFrame:
    """Rows read from files, in the order in which they were written.

    Reading alone does not keep it, as files are dealt to tasks by size. What is not read from one table has
    no such order and stays as it is.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    try:
        return df.orderBy(part, "_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return df


def text_digest(text: str) -> Column:
    """128 bits that stand for a text where rows are compared; null for a null text."""
    return F.unhex(F.md5(F.col(text)))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; a null text is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def text_key(text: bytes) -> int:
    """Signed 64-bit hash that tells apart rows with one id and different texts."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)
