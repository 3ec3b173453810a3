"""Batch jobs of the threshold alert over the stored quote and rule topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import alerts
from tickertape.operators.archive import archive_dedup
from tickertape.operators.messages import (decode_quotes, distinct_quotes, distinct_rules,
                                           quotes_for_join, rules_for_join)
from tickertape.operators.stats import close_quantiles, distinct_symbols_per_day
from tickertape.session import ensure_utc
from tickertape.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return (quotes_for_join(tables.quote_messages(spark, folder)),
            rules_for_join(tables.rule_messages(spark, folder)))


def threshold_join(spark: SparkSession, folder: str) -> DataFrame:
    q, r = _inputs(spark, folder)
    return alerts.threshold_join(q, r)


def render_alert(spark: SparkSession, folder: str) -> DataFrame:
    q, r = _inputs(spark, folder)
    return alerts.render_alert(q, r)


def _newest_candidates(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return alerts.newest_candidates(quotes_for_join(tables.quote_messages(spark, folder), distinct=False),
                                    rules_for_join(tables.rule_messages(spark, folder)))


def latest_match(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.latest_match(_newest_candidates(spark, folder))


def newest_match_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the notification the alert mail would send for that ticker's newest match
    over the whole stored history (the batch form of the alert stream's outbox)."""
    return alerts.newest_match_per_symbol(_newest_candidates(spark, folder))


def rule_ttl_join(spark: SparkSession, folder: str, ttl: str = "7 days") -> DataFrame:
    q, r = _inputs(spark, folder)
    return alerts.rule_ttl_join(q, r, ttl)


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    q, r = _inputs(spark, folder)
    return alerts.rule_match_counts(q, r)


def approx_match_fanout(spark: SparkSession, folder: str) -> DataFrame:
    q, r = _inputs(spark, folder)
    return alerts.match_fanout(q, r)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, the unbroken runs of quotes at or above its threshold, so that a user can get
    one alert per run instead of one per quote."""
    q, r = _inputs(spark, folder)
    return alerts.alert_episodes(q, r, rows_at_most=tables.row_count(spark, folder, "quote_messages"))


def current_threshold(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return alerts.current_threshold(distinct_rules(tables.rule_messages(spark, folder)))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return close_quantiles(distinct_quotes(tables.quote_messages(spark, folder), fields=["name", "close"]))


def approx_distinct_symbols_per_day(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return distinct_symbols_per_day(decode_quotes(tables.quote_messages(spark, folder), fields=["name", "date"]))


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each rule, how often the archived history met it: matching archive rows, their
    distinct dates and the first and last such date.

    Archive rows meeting a rule are found with the same size-checked broadcast of the rules
    as the alert join, and counted as they are produced; distinct dates are counted from
    (rule, date) pairs combined map-side.
    """
    ensure_utc(spark)
    rules = rules_for_join(tables.rule_messages(spark, folder))
    hist = archive_dedup(tables.stock_archive(spark, folder)).where(
        F.col("name").isNotNull() & F.col("close").isNotNull()).select(
        "name", "date", F.col("close").cast("double").alias("close"))
    r = alerts.broadcast_if_small(
        rules.select("r_partition", "r_offset", F.col("name").alias("r_name"), "priceConfig"),
        alerts.BROADCAST_RULE_ROWS)
    hits = hist.join(r, (F.col("name") == F.col("r_name")) & (F.col("close") >= F.col("priceConfig")))
    per_day = hits.groupBy("r_partition", "r_offset", "date").agg(F.count(F.lit(1)).alias("n"))
    per_rule = (per_day.groupBy("r_partition", "r_offset")
                .agg(F.sum("n").alias("hits"), F.count("date").alias("hit_days"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return (rules.join(per_rule, ["r_partition", "r_offset"], "left")
            .select("r_partition", "r_offset", "name", "priceConfig",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
                    F.coalesce(F.col("hit_days"), F.lit(0)).cast("long").alias("hit_days"),
                    "first_date", "last_date"))
