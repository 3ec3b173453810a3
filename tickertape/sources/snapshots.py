"""Small tables that a stream carries from one micro-batch to the next.

Each micro-batch writes the whole table anew, in a folder of its own. A micro-batch that is run again reads what
the one before it left and overwrites its own folder, so it changes nothing. The cost of a micro-batch follows the
size of the table, not the number of micro-batches so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Offsets are joined to runs within stretches of this length.
STRETCH = 1 << 20


@dataclass(frozen=True)
class Snapshots:
    """Versions of one table below ``folder``, by micro-batch."""

    folder: str
    schema: str

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest version, or the newest that a micro-batch earlier than ``before`` wrote; empty if there is none."""
        if before:
            try:  # nearly always there, and found without listing the folder
                return spark.read.schema(self.schema).parquet(self.path(before - 1))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        numbers = [n for n in self._batches(spark) if before is None or n < before]
        if not numbers:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path(max(numbers)))

    def _batches(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.folder)
        store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [entry.getPath().getName() for entry in store.listStatus(folder)] if store.exists(folder) else []
        return [int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")]

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(self.path(batch_id))


class SeenPositions:
    """An index of the message positions that a stream has taken, as runs of consecutive offsets.

    A broker numbers the messages of a partition without gaps, so the index holds one run for each partition, however
    much the stream has taken. Messages that are skipped or come out of order leave more runs until the gaps fill.
    """

    def __init__(self, folder: str):
        self.runs = Snapshots(folder, "partition int, first long, last long")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a micro-batch (with ``partition`` and ``offset``) at positions that no earlier one held."""
        low, high = F.col("first"), F.col("last")
        ends = batch.agg(F.min("offset"), F.max("offset")).first()
        if ends[0] is None:
            return batch
        runs = self.runs.read(batch.sparkSession, batch_id).where((high >= ends[0]) & (low <= ends[1]))
        within = lambda offset: F.floor(offset / STRETCH)
        runs = runs.select(F.col("partition").alias("_partition"), "first", "last", F.explode(F.sequence(
            within(F.greatest(low, F.lit(ends[0]))), within(F.least(high, F.lit(ends[1]))))).alias("_stretch"))
        return batch.join(runs, (F.col("partition") == F.col("_partition")) & (within(F.col("offset")) == F.col("_stretch"))
                          & F.col("offset").between(low, high), "left_anti")

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Adds all positions of a micro-batch to the index."""
        stretch = Window.partitionBy("partition", F.floor(F.col("offset") / STRETCH)).orderBy("offset")
        new = batch.select("partition", "offset").distinct().withColumn("run", F.col("offset") - F.row_number().over(stretch)) \
            .groupBy("partition", F.floor(F.col("offset") / STRETCH), "run") \
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select("partition", "first", "last")
        # Runs that meet or overlap become one. Runs are few, so a partition's fit in one task.
        order = Window.partitionBy("partition").orderBy("first", "last")
        reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        runs = self.runs.read(batch.sparkSession, batch_id).unionByName(new) \
            .withColumn("starts", F.when(F.col("first") <= reached + 1, 0).otherwise(1)) \
            .withColumn("run", F.sum("starts").over(order)) \
            .groupBy("partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
        self.runs.write(runs.coalesce(1), batch_id)


class FileRanges:
    """The offsets that each file of a stored table holds, so that a look-up opens only files it can need.

    The table is read once, when the index is made; its later growth is not seen.
    """

    def __init__(self, table: DataFrame):
        """``table`` has ``src_partition`` and ``src_offset`` and is read from Parquet files."""
        self.schema = table.select("src_partition", "src_offset").schema
        rows = table.where(F.col("src_partition").isNotNull() & F.col("src_offset").isNotNull()) \
            .groupBy(F.input_file_name().alias("file")).agg(F.min("src_offset").alias("first"), F.max("src_offset").alias("last"))
        self.files = [(unquote(file), first, last) for file, first, last in rows.collect()]

    def stored_positions(self, spark: SparkSession, low: int, high: int) -> DataFrame | None:
        """``src_partition, src_offset`` of the rows from ``low`` to ``high``; None if no file has any."""
        files = [file for file, first, last in self.files if first <= high and last >= low]
        if files:
            return spark.read.schema(self.schema).parquet(*files).where(F.col("src_offset").between(low, high))
        return None
