"""Reading daily-bar CSV files as numbered lines.

A batch read splits large files over many tasks. Each task numbers the lines of its split, and the sizes of the
splits tell how many lines of the file come before. A stream takes each new file as a whole, since a micro-batch
has no second look at its files. The lines then go through :func:`tickertape.operators.csv_quotes.scan_quotes`,
which applies the declared schema and sets bad lines aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.numbering import numbered


def read_csv_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``file_name, line_no, line`` for every line of the CSV files below ``path``.

    Lines end with a line feed; carriage returns stay part of the line. Numbers start from 1 in each file.
    """
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    return numbered(lines, "file_name", "split", "row", "place").select(
        "file_name", (F.col("place") + 1).cast("int").alias("line_no"), "line")


def stream_csv_lines(spark: SparkSession, path: str, glob: str = "*.csv",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream: each new file in ``path`` arrives whole in one micro-batch."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True)
    parts = F.split(F.col("value"), "\n", -1)
    # A line feed at the end of a file ends its last line; it does not start an empty one.
    parts = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(F.col("_metadata.file_path").alias("file_name"),
                        F.posexplode(parts).alias("_i", "line")).select(
        "file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")
