"""Long-running streaming services: each ``start_*`` function subscribes to live topics, starts
a query with its checkpoint and returns the running :class:`StreamingQuery`.

All of them write to sinks that tolerate a replayed micro-batch, so a restart from the same
checkpoint (after an executor or driver failure) neither loses nor repeats rows. Paths must
be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertape.operators.messages import decode_quotes, ingest_audit
from tickertape.session import ensure_utc
from tickertape.sources import tables
from tickertape.sources.snapshots import FileRanges
from tickertape.sources.topics import Topic, read_stream
from tickertape.streaming import jobs


def _start(df: DataFrame, *, sink: str | None, checkpoint: str, trigger: str | None,
           foreach_batch=None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").option("path", sink).start()


def start_alert_stream(spark: SparkSession, quotes: Topic, rules: Topic, outbox: str, checkpoint: str,
                       trigger: str | None = None, rule_ttl: str | None = None) -> StreamingQuery:
    """Match live quotes against live rules and write, per micro-batch and ticker, the
    notification for the newest match to ``outbox`` (one folder per batch id). A new
    subscription starts at the latest offsets; ``rule_ttl`` bounds how long a rule applies,
    which lets the join evict old state."""
    ensure_utc(spark)
    q = jobs.quote_stream(read_stream(spark, quotes, starting="latest"))
    r = jobs.rule_stream(read_stream(spark, rules, starting="latest"))
    matches = jobs.alert_matches(q, r, ttl=rule_ttl)
    return _start(matches, sink=None, checkpoint=checkpoint, trigger=trigger,
                  foreach_batch=jobs.outbox_writer(outbox))


def start_archiver(spark: SparkSession, quotes: Topic, archive, rejects: str, checkpoint: str,
                   existing_archive_folder: str | None = None, max_per_trigger: int = 100_000,
                   trigger: str | None = None) -> StreamingQuery:
    """Append every valid quote once to ``archive`` (a folder, or a
    :class:`tickertape.sources.archive_store.JdbcArchive`) and quarantine the rest in
    ``rejects``, reading the topic from the earliest offset with a bound on the messages per
    trigger."""
    ensure_utc(spark)
    raw = read_stream(spark, quotes, starting="earliest", max_per_trigger=max_per_trigger)
    existing = None
    if existing_archive_folder:
        existing = FileRanges(tables.stock_archive(spark, existing_archive_folder))
    return _start(raw, sink=None, checkpoint=checkpoint, trigger=trigger,
                  foreach_batch=jobs.archive_writer(archive, rejects, existing))


def start_close_feed(spark: SparkSession, quotes: Topic, feed: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Append every live quote's ticker, time and close to the chart feed."""
    ensure_utc(spark)
    raw = read_stream(spark, quotes, starting="latest")
    d = decode_quotes(raw, with_parsed=True, fields=["name", "date", "close"])
    out = d.where("parsed").select("src_partition", "src_offset", "name", "date", "close")
    return _start(out, sink=feed, checkpoint=checkpoint, trigger=trigger)


def start_ingest_audit(spark: SparkSession, quotes: Topic, audit: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Append one audit row per consumed delivery: envelope and parsed record."""
    ensure_utc(spark)
    raw = read_stream(spark, quotes, starting="earliest")
    return _start(ingest_audit(raw), sink=audit, checkpoint=checkpoint, trigger=trigger)
