"""Consecutive numbers for rows that many tasks hold, without bringing a group's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, part: str, row: str, number: str) -> DataFrame:
    """Adds ``number``, the place of each row in its ``group``, from 0.

    A group's rows lie in parts. ``row`` grows by one from row to row within a part and may start anywhere. Only the
    size of each part is gathered; running sums over these sizes tell where each part starts in its group.
    """
    sizes = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("_size"), F.min(row).alias("_first"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy(part)) - F.col("_size")
    starts = sizes.select(group, part, (before - F.col("_first")).alias("_shift"))
    return rows.join(starts, [group, part]).withColumn(number, F.col(row) + F.col("_shift")).drop("_shift")
