"""Encoding rows as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.json_codec import to_json_text
from tickertape.schemas import QUOTE_TOPIC


def quote_messages_from_archive(archive: DataFrame) -> DataFrame:
    """One quote message per archive row with a ticker, keyed by the ticker, for replaying the
    archive onto the quote topic. Prices keep their stored decimal values."""
    a = archive.where(F.col("name").isNotNull())
    value = to_json_text(F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("open"), F.col("high"),
                         F.col("low"), F.col("close"), F.col("adjclose").alias("adjClose"),
                         F.col("volume"), F.col("name"))
    return a.select("id", F.col("name").alias("msg_key"), F.lit(QUOTE_TOPIC).alias("topic"),
                    value.alias("value"))
