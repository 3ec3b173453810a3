"""Batch jobs of the ingest side: decoding topics, the archive, CSV files and submissions.

Functions named after a report return a DataFrame; functions starting with ``write_`` run a
job that stores its result (and, where the job has one, its quarantine) under given paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import archive as arc
from tickertape.operators import csv_quotes, messages, publish, rules
from tickertape.session import ensure_utc
from tickertape.sources import tables
from tickertape.sources.csv_files import read_csv_lines
from tickertape.sources.topics import Topic, write_batch


def decode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return messages.decode_quotes(tables.quote_messages(spark, folder))


def decode_rules(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return messages.decode_rules(tables.rule_messages(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return messages.ingest_audit(tables.quote_messages(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return messages.duplicate_delivery_report(tables.quote_messages(spark, folder))


def malformed_message_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return messages.malformed_message_report(tables.quote_messages(spark, folder),
                                             tables.rule_messages(spark, folder))


def symbol_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return messages.symbol_name_variants(tables.quote_messages(spark, folder),
                                         tables.rule_messages(spark, folder))


def archive_projection(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return arc.archive_projection(tables.quote_messages(spark, folder))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return arc.archive_rejects(tables.quote_messages(spark, folder))


def write_archive_rejects(spark: SparkSession, folder: str, target: str) -> None:
    """Store the quarantine, one row per (partition, offset): rewritten as a whole, so a
    rerun never repeats a row."""
    archive_rejects(spark, folder).write.mode("overwrite").partitionBy("src_partition").parquet(target)


def archive_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return arc.archive_reject_summary(tables.quote_messages(spark, folder))


def archive_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return arc.archive_dedup(tables.stock_archive(spark, folder))


def write_archive_dedup(spark: SparkSession, folder: str, target: str) -> None:
    """Rewrite the archive without redelivered copies into ``target`` (a new table; the
    source table is left as it is)."""
    archive_dedup(spark, folder).write.mode("overwrite").parquet(target)


def archive_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return arc.archive_daily_bars(tables.stock_archive(spark, folder))


def csv_quote_scan(spark: SparkSession, folder: str) -> DataFrame:
    return csv_quotes.scan_quotes(tables.quote_csv_lines(spark, folder))


def csv_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return csv_quotes.line_rejects(tables.quote_csv_lines(spark, folder))


def write_csv_quote_scan(spark: SparkSession, folder: str, accepted: str, rejected: str) -> None:
    """Parse CSV lines into typed quotes and quarantine the rejected lines with their file,
    line number and reason."""
    lines = tables.quote_csv_lines(spark, folder)
    csv_quotes.scan_quotes(lines).write.mode("overwrite").parquet(accepted)
    csv_quotes.line_rejects(lines).write.mode("overwrite").parquet(rejected)


def csv_quote_publish(spark: SparkSession, folder: str) -> DataFrame:
    return csv_quotes.quote_messages_from_csv(tables.quote_csv_lines(spark, folder))


def write_csv_quote_publish(spark: SparkSession, folder: str, topic: Topic, rejected: str) -> None:
    """Publish every accepted CSV bar to the quote topic keyed by ticker; quarantine the rest."""
    lines = tables.quote_csv_lines(spark, folder)
    msgs = csv_quotes.quote_messages_from_csv(lines).select(F.col("msg_key").alias("key"), "value")
    write_batch(msgs, topic)
    csv_quotes.line_rejects(lines).write.mode("overwrite").parquet(rejected)


def write_csv_file_publish(spark: SparkSession, csv_path: str, topic: Topic, rejected: str,
                           glob: str = "*.csv") -> None:
    """Publish the bars of the CSV files below ``csv_path`` (one ticker per file, named
    ``<TICKER>_<anything>.csv``) to the quote topic keyed by ticker; quarantine bad lines."""
    lines = read_csv_lines(spark, csv_path, glob)
    msgs = csv_quotes.quote_messages_from_csv(lines).select(F.col("msg_key").alias("key"), "value")
    write_batch(msgs, topic)
    csv_quotes.line_rejects(lines).write.mode("overwrite").parquet(rejected)


def quote_publish(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return publish.quote_messages_from_archive(tables.stock_archive(spark, folder))


def write_quote_publish(spark: SparkSession, folder: str, topic: Topic) -> None:
    """Replay the archive onto the quote topic, partitioned by ticker key."""
    msgs = quote_publish(spark, folder).select(F.col("msg_key").alias("key"), "value")
    write_batch(msgs, topic)


def build_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.build_rules(tables.threshold_submissions(spark, folder))


def submission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rules.submission_rejects(tables.threshold_submissions(spark, folder))


def rule_submission_publish(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return rules.rule_messages_from_submissions(tables.threshold_submissions(spark, folder))


def write_rule_submission_publish(spark: SparkSession, folder: str, topic: Topic, rejected: str) -> None:
    """Publish accepted submissions to partition 0 of the rule topic; report the rejects."""
    subs = tables.threshold_submissions(spark, folder)
    msgs = rules.rule_messages_from_submissions(subs).select(
        F.lit(None).cast("string").alias("key"), "value", F.col("msg_partition").alias("partition"))
    write_batch(msgs, topic)
    rules.submission_rejects(subs).write.mode("overwrite").parquet(rejected)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """One price per ticker and date: the archive's daily close, else the close of the day's
    latest quote on the topic, else the close of the CSV files.

    Rows without a ticker, date or close are left out first, so an empty close never hides a
    price of the same day.
    """
    ensure_utc(spark)

    def daily(rows: DataFrame, rank: int, source: str, order: list[str]) -> DataFrame:
        priced = rows.where(F.col("name").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
        last = F.max_by(F.col("close").cast("double"), F.struct(*order))
        return (priced.groupBy("name", F.to_date("date").alias("date")).agg(last.alias("price"))
                .select("name", "date", F.struct(F.lit(rank).alias("rank"), F.lit(source).alias("source"),
                                                 "price").alias("found")))

    archive = daily(arc.archive_daily_bars(tables.stock_archive(spark, folder)), 1, "archive", ["date"])
    # Copies of a message are equal, so the latest quote is the same with and without them.
    quotes = messages.decode_quotes(tables.quote_messages(spark, folder), fields=["name", "date", "close"])
    topic = daily(quotes, 2, "topic", ["date", "src_partition", "src_offset"])
    csv = daily(csv_quotes.scan_quotes(tables.quote_csv_lines(spark, folder)), 3, "csv", ["file_name", "line_no"])
    return (archive.unionByName(topic).unionByName(csv)
            .groupBy("name", "date").agg(F.min("found").alias("found"))
            .select("name", "date", "found.price", "found.source"))


def write_price_history(spark: SparkSession, folder: str, target: str) -> None:
    price_history(spark, folder).write.mode("overwrite").parquet(target)


def reconciled_closes(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Daily closes from CSV lines next to the archive's daily bars, for the days that have both.

    When a day appears on several CSV lines, the line with the greatest (file, line) wins.
    """
    won = (csv_quotes.scan_quotes(lines).groupBy("name", "date")
           .agg(F.max(F.struct("file_name", "line_no", "close")).alias("w"))
           .select("name", "date", F.col("w.close").alias("csv_close"))
           .where(F.col("csv_close").isNotNull()))
    bars = (arc.archive_daily_bars(archive).where(F.col("close").isNotNull())
            .select("name", "date", F.col("close").cast("double").alias("archive_close")))
    return won.join(bars, ["name", "date"], "inner").select(
        "name", "date", "csv_close", "archive_close",
        (F.col("csv_close") - F.col("archive_close")).alias("diff"))


def csv_archive_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Where the CSV files and the archive give different prices for a ticker's day."""
    return reconciled_closes(tables.quote_csv_lines(spark, folder), tables.stock_archive(spark, folder))
