"""Operators that map quote messages to the relational archive and maintain it.

The archive stores prices as ``decimal(10,6)`` and volume as a 32-bit integer. A message is
``ok`` when its value is a JSON object and every price and the volume fit those types;
otherwise it is ``malformed`` (not a JSON object) or ``out_of_range``. NULL fields stay
NULL and never cause a rejection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.messages import decode_quotes
from tickertape.schemas import ARCHIVE_PRICE, QUOTE_PRICE_FIELDS

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _projected(quote_messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The archive projection of every delivery; ``keep`` names message columns to carry along."""
    d = decode_quotes(quote_messages, keep=keep, with_parsed=True, as_written=True)
    wide = {p: F.col("as_written")[p] for p in QUOTE_PRICE_FIELDS}
    too_big = None
    for p in QUOTE_PRICE_FIELDS:
        bad = F.col(p).isNotNull() & (wide[p].isNull() | (F.abs(wide[p]) >= 10000))
        too_big = bad if too_big is None else (too_big | bad)
    vol_bad = F.col("as_written.huge_volume") | (
        F.col("volume").isNotNull() & ((F.col("volume") < _INT_MIN) | (F.col("volume") > _INT_MAX)))
    status = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(too_big | vol_bad, F.lit("out_of_range"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    staged = d.withColumn("status", status)
    return staged.select(
        "src_partition", "src_offset", "status", *(keep or []),
        F.when(ok, F.to_date(F.col("date"))).alias("date"),
        *[F.when(ok, wide[p].cast(ARCHIVE_PRICE)).alias(p.lower()) for p in QUOTE_PRICE_FIELDS],
        F.when(ok, F.col("volume").cast("int")).alias("volume"),
        F.when(ok, F.col("name")).alias("name"))


def archive_projection(quote_messages: DataFrame) -> DataFrame:
    """One row per distinct message: ``src_partition, src_offset, status`` and the archive
    fields (NULL unless the status is ``ok``)."""
    return _projected(quote_messages).dropDuplicates(["src_partition", "src_offset"])


def judged_messages(quote_messages: DataFrame) -> DataFrame:
    """:func:`archive_projection` with ``msg_timestamp`` and, for rejected messages only, the
    raw text, so that one pass serves both the archive and the quarantine."""
    judged = _projected(quote_messages, ["timestamp", "value"])
    text = F.when(F.col("status") != "ok", F.col("value").cast("string"))
    return (judged.withColumn("value_text", text).withColumnRenamed("timestamp", "msg_timestamp").drop("value")
            .dropDuplicates(["src_partition", "src_offset"]))


def rejects_of(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("status") != "ok").select(
        "src_partition", "src_offset", F.col("status").alias("reason"), "msg_timestamp", "value_text")


def archive_rejects(quote_messages: DataFrame) -> DataFrame:
    """The archiver's quarantine: messages that cannot be stored, with reason and raw text."""
    return rejects_of(judged_messages(quote_messages))


def archive_reject_summary(quote_messages: DataFrame) -> DataFrame:
    return (archive_projection(quote_messages).groupBy("src_partition", "status")
            .agg(F.count(F.lit(1)).alias("messages")))


def archive_dedup(archive: DataFrame) -> DataFrame:
    """Drop redelivered copies: of the rows sharing a non-NULL (src_partition, src_offset)
    only the one with the smallest id is kept; rows without a source position are kept.

    Rows without a position bypass the grouping, so they cannot pile up under one NULL key.
    """
    positioned = F.col("src_partition").isNotNull() & F.col("src_offset").isNotNull()
    # Rows of one source position are ranked by id; the position is close to unique, so the
    # shuffle spreads evenly whatever the ticker mix.
    w = Window.partitionBy("src_partition", "src_offset").orderBy("id")
    first = (archive.where(positioned).withColumn("_rank", F.row_number().over(w))
             .where(F.col("_rank") == 1).drop("_rank"))
    return first.unionByName(archive.where(~positioned))


def archive_daily_bars(archive: DataFrame) -> DataFrame:
    """One daily bar per ticker and date from intraday archive rows.

    Copies of one source message count once (the smallest id). open is the non-NULL open of
    the smallest id, high the greatest high, low the least low, close and adjclose the
    non-NULL values of the greatest id, volume the sum of non-NULL volumes.
    """
    rows = archive.where(F.col("name").isNotNull() & F.col("date").isNotNull())
    firsts = archive_dedup(rows)

    def first_by_id(c, largest=False):
        # The value of the smallest (or greatest) id among rows where it is not NULL.
        order = F.when(F.col(c).isNotNull(), F.col("id"))
        return F.max_by(c, order) if largest else F.min_by(c, order)

    return (firsts.groupBy("name", "date")
            .agg(first_by_id("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 first_by_id("close", True).alias("close"), first_by_id("adjclose", True).alias("adjclose"),
                 F.sum(F.col("volume").cast("long")).alias("volume"), F.count(F.lit(1)).alias("quotes")))

