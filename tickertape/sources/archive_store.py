"""Where the archiver stores accepted quotes: Parquet folders or a relational table.

The archiver keeps its own index of the source positions it has taken. A micro-batch that was only half
written is run again. In a Parquet archive it then overwrites its folder; a relational table may hold some of its
rows already, so that target tells which positions of an offset range it has.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetArchive:
    """Archive rows in ``folder``, one sub-folder per micro-batch (``batch_id=<n>``)."""
    folder: str

    def stored_positions(self, spark: SparkSession, lo: int, hi: int) -> DataFrame | None:
        return None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


@dataclass(frozen=True)
class JdbcArchive:
    """Archive rows in a relational ``table`` whose ``id`` the database assigns on insert.

    ``properties`` holds the JDBC driver class and credentials; ``batchsize`` rows are sent per
    round trip. Only the batch's offset range of stored positions is read back, as a pushed-down
    query.
    """
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 10_000

    def stored_positions(self, spark: SparkSession, lo: int, hi: int) -> DataFrame | None:
        query = (f"(SELECT src_partition, src_offset FROM {self.table} "
                 f"WHERE src_offset BETWEEN {int(lo)} AND {int(hi)}) stored")
        return spark.read.jdbc(self.url, query, properties=self.properties)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.jdbc(self.url, self.table, mode="append",
                        properties={**self.properties, "batchsize": str(self.batchsize)})
