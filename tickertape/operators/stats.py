"""Summary statistics over decoded quotes, for monitoring and for choosing thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: the returned value's rank is within n/accuracy of
# the requested rank, far inside the 1% a threshold picker needs.
QUANTILE_ACCURACY = 20_000


def close_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker: exact number of quotes and approximate median, 90th and 99th percentile
    of the close. The sketch merges map-side, so a hot ticker never sits in one task."""
    q = quotes.where(F.col("name").isNotNull() & F.col("close").isNotNull())
    pct = F.percentile_approx("close", [0.5, 0.9, 0.99], accuracy)
    return (q.groupBy("name").agg(F.count(F.lit(1)).alias("quotes"), pct.alias("p"))
            .select("name", "quotes", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def distinct_symbols_per_day(quotes: DataFrame) -> DataFrame:
    """Per UTC day: quotes (all deliveries) and the number of distinct tickers.

    The ticker count is exact: (day, ticker) pairs are combined map-side, and there are few
    of them next to the quotes, so exactness costs one small shuffle.
    """
    q = quotes.where(F.col("name").isNotNull() & F.col("date").isNotNull()) \
              .withColumn("day", F.to_date("date"))
    per_pair = q.groupBy("day", "name").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("day")
            .agg(F.sum("n").cast("long").alias("quotes"), F.count(F.lit(1)).alias("tickers")))
