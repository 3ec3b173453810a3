"""Structured Streaming jobs of the quote service.

Every job reads topics through :mod:`tickertape.sources.topics`, keeps its progress and
state in a checkpoint, and writes to a sink that tolerates a replayed micro-batch:
append-only file sinks (Spark's file sink commits each batch exactly once) or
``foreachBatch`` writes that overwrite the folder of their own batch id. A restart from the
same checkpoint therefore neither loses nor repeats rows.

The ``(spark, folder)`` functions at the end run a job over the stored topics of a table
folder until everything present has been processed (``availableNow``), then return what the
job wrote, read back as a table. The checkpoint and output live in a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.operators import alerts
from tickertape.operators.archive import judged_messages, rejects_of
from tickertape.operators.messages import (decode_quotes, decode_rules, distinct_quotes, distinct_rules,
                                           envelope, rules_for_join)
from tickertape.session import ensure_utc, run_folder
from tickertape.sources.archive_store import ParquetArchive
from tickertape.sources import tables
from tickertape.sources.snapshots import FileRanges, SeenPositions, Snapshots
from tickertape.sources.topics import Topic, read_stream

QUOTE_DELAY = "1 day"
RULE_DELAY = "1 second"
ALERT_SUBJECT = "Stock price alert"

# State partitions one ticker's quotes are spread over in the alert join; its rules, which are
# few, are copied to each.
TICKER_SPLITS = 8

# Bytes of files that the archiver takes per micro-batch. Each has a fixed cost, so many small files are taken at once.
ARCHIVE_BATCH = 1 << 30

_QUOTE_FIELDS = ["name", "date", "close"]


# --------------------------------------------------------------------------------------
# Stream building blocks.


def quote_stream(raw: DataFrame, delay: str = QUOTE_DELAY) -> DataFrame:
    """Decoded quotes that can match a rule, watermarked on the quote date.

    Quotes are de-duplicated on (partition, offset, date) under the watermark. That one
    stateful step drops redelivered copies and quotes dated before the watermark (the join
    alone would keep late rows, since its condition names no time column), and its state is
    evicted once the watermark passes. Quotes without a date are never late.
    """
    q = decode_quotes(raw, fields=_QUOTE_FIELDS)
    q = q.where(F.col("name").isNotNull() & F.col("close").isNotNull())
    q = q.select(F.col("src_partition").alias("q_partition"), F.col("src_offset").alias("q_offset"),
                 "name", "date", "close")
    return q.withWatermark("date", delay).dropDuplicates(["q_partition", "q_offset", "date"])


def rule_stream(raw: DataFrame, delay: str = RULE_DELAY) -> DataFrame:
    """Decoded rules with a ticker and a threshold, watermarked on the submission time and
    de-duplicated on (partition, offset, time) the same way as quotes."""
    r = decode_rules(raw, fields=["name", "priceConfig", "timestampConfig"])
    r = r.where(F.col("name").isNotNull() & F.col("priceConfig").isNotNull())
    r = r.select(F.col("src_partition").alias("r_partition"), F.col("src_offset").alias("r_offset"),
                 "name", "priceConfig", "timestampConfig")
    return r.withWatermark("timestampConfig", delay).dropDuplicates(["r_partition", "r_offset", "timestampConfig"])


def alert_matches(quotes: DataFrame, rules: DataFrame, ttl: str | None = None) -> DataFrame:
    """The alert join run incrementally: both sides are kept in state and each pair is
    emitted once, when its second half arrives. Without ``ttl`` the state is never evicted
    (rules never expire); with it, the time bound lets the watermarks evict old rows."""
    return alerts.threshold_join(quotes, rules, ttl=ttl, splits=TICKER_SPLITS)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def outbox_writer(outbox: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: one notification per ticker for the batch's newest match,
    written to the batch's own folder so a replayed batch overwrites instead of repeating."""
    def write(matches: DataFrame, batch_id: int) -> None:
        notes = alerts.newest_match_per_symbol(matches)
        notes = notes.select(F.lit(batch_id).cast("long").alias("batch_id"), "name",
                             F.lit(ALERT_SUBJECT).alias("subject"), "body", "date", "close",
                             "priceConfig", "timestampConfig")
        notes.write.mode("overwrite").parquet(_batch_folder(outbox, batch_id))
    return write


def upsert_log_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for updated aggregate rows: each batch's updates go to their
    own folder; the current value of a key is its row from the greatest batch."""
    def write(updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(_batch_folder(target, batch_id)))
    return write


def latest_from_log(log: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def archive_writer(archive, rejects: str, existing: FileRanges | None,
                   run: int | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function of the archiver.

    ``archive`` is a :mod:`tickertape.sources.archive_store` target (a folder path means
    Parquet). A batch's distinct messages that no earlier batch held and that are not in
    ``existing`` are projected; accepted rows are appended to the target and rejected ones, with
    the reason and raw text, go to ``rejects`` in the batch's own folder. The positions of all go
    to an index beside the rejects, so no batch reads what earlier ones stored. ``run``, if given,
    is stored with each accepted row.
    """
    target = ParquetArchive(archive) if isinstance(archive, str) else archive
    quarantine = ParquetArchive(rejects)
    seen = SeenPositions(f"{rejects}/_positions")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        todo = judged_messages(seen.unseen(batch, batch_id))
        lo, hi = batch.agg(F.min("offset"), F.max("offset")).first()
        if lo is None:
            return
        for store in (existing, target):
            stored = store and store.stored_positions(spark, lo, hi)
            if stored is not None:
                todo = todo.join(stored, ["src_partition", "src_offset"], "left_anti")
        todo = todo.persist()
        accepted = todo.where(F.col("status") == "ok").drop("status", "msg_timestamp", "value_text")
        if run is not None:
            accepted = accepted.withColumn("run", F.lit(run))
        target.append(accepted, batch_id)
        quarantine.append(rejects_of(todo), batch_id)
        seen.record(batch, batch_id)
        todo.unpersist()
    return write


def current_threshold_writer(view: Snapshots) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that brings each ticker's current threshold up to date.

    ``view`` gets a version per batch. A message counts when it is first delivered, however late; copies are told by
    an index of the positions taken, which holds one run of offsets for each partition of the topic.
    """
    seen = SeenPositions(f"{view.folder}/_positions")

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = distinct_rules(seen.unseen(batch, batch_id), fields=["name", "priceConfig", "timestampConfig"])
        known = view.read(batch.sparkSession, batch_id).unionByName(alerts.current_threshold(rules))
        best = F.max(F.struct("timestampConfig", "priceConfig")).alias("m")
        view.write(known.groupBy("name").agg(best, F.sum("rules").alias("rules"))
                   .select("name", "m.priceConfig", "m.timestampConfig", "rules"), batch_id)
        seen.record(batch, batch_id)
    return write


# --------------------------------------------------------------------------------------
# Running jobs over the stored topics of a table folder.


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_topic(spark: SparkSession, folder: str, table: str, name: str) -> Topic:
    """The stored topic ``table`` of a table folder as a folder transport."""
    path = tables.table_path(folder, table)
    if _is_dir(spark, path):
        return Topic(name, folder=path)
    return Topic(name, folder=folder.rstrip("/"), glob=f"{table}.parquet")


def delivered_topics(spark: SparkSession, folder: str, side: str, name: str) -> list[Topic]:
    """The stored topic of ``side`` (``quote`` or ``rule``) up to an outage, and with the backlog that follows it.

    A stream that resumes looks up the files it took last, so the second topic still has those of the first.
    """
    root = folder.rstrip("/")
    whole = Topic(name, folder=f"{root}/{{{side}_messages,{side}_backlog}}.parquet", root=root)
    return [stored_topic(spark, folder, f"{side}_messages", name), whole]


def _quotes_topic(spark, folder):
    return stored_topic(spark, folder, "quote_messages", "data")


def _rules_topic(spark, folder):
    return stored_topic(spark, folder, "rule_messages", "config")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _file_sink(df: DataFrame, sink: str, checkpoint: str) -> None:
    _run(df.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], like.schema)
        raise


def _envelope_job(spark: SparkSession, topic: Topic, job: str) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, job)
    stream = read_stream(spark, topic, starting="latest", fail_on_data_loss=False)
    out = envelope(stream)
    _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/out", out)


def quote_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the quote topic; every delivery with its envelope and text."""
    return _envelope_job(spark, _quotes_topic(spark, folder), "quote_stream_source")


def rule_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the threshold topic; every delivery with its envelope and text."""
    return _envelope_job(spark, _rules_topic(spark, folder), "rule_stream_source")


def stream_threshold_join(spark: SparkSession, folder: str) -> DataFrame:
    """The alert join over both topics as streams, written to an append-only table."""
    ensure_utc(spark)
    run = run_folder(spark, "stream_threshold_join")
    q = quote_stream(read_stream(spark, _quotes_topic(spark, folder), starting="earliest"))
    r = rule_stream(read_stream(spark, _rules_topic(spark, folder), starting="earliest"))
    out = alert_matches(q, r)
    _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/out", out)


def stream_static_threshold_join(spark: SparkSession, folder: str) -> DataFrame:
    """Live quotes matched against a snapshot of the rules held as a table (broadcast when a
    count proves it small). No watermark: a static side has no state to evict.

    Nearly all time goes into writing the matches, which are many times the quotes. So the quotes are dealt evenly to
    all cores first, however few files they come in."""
    ensure_utc(spark)
    run = run_folder(spark, "stream_static_threshold_join")
    raw = read_stream(spark, _quotes_topic(spark, folder), starting="earliest")
    q = decode_quotes(raw, fields=_QUOTE_FIELDS).where(
        F.col("name").isNotNull() & F.col("close").isNotNull()).select(
        F.col("src_partition").alias("q_partition"), F.col("src_offset").alias("q_offset"), "name", "date", "close")
    rules = rules_for_join(tables.rule_messages(spark, folder))
    q = q.repartition(2 * spark.sparkContext.defaultParallelism, "q_partition", "q_offset")
    out = alerts.threshold_join(q, rules, splits=TICKER_SPLITS)
    _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/out", out)


def _alert_run(spark: SparkSession, folder: str, job: str) -> tuple[str, DataFrame]:
    ensure_utc(spark)
    run = run_folder(spark, job)
    q = quote_stream(read_stream(spark, _quotes_topic(spark, folder), starting="earliest"))
    r = rule_stream(read_stream(spark, _rules_topic(spark, folder), starting="earliest"))
    matches = alert_matches(q, r)
    _run(matches.writeStream.foreachBatch(outbox_writer(f"{run}/outbox")), f"{run}/checkpoint")
    schema_like = spark.createDataFrame([], "batch_id long, name string, subject string, body string, "
                                            "date timestamp, close double, priceConfig double, "
                                            "timestampConfig timestamp")
    return run, _read_or_empty(spark, f"{run}/outbox", schema_like)


def threshold_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch and ticker, the notification for the newest match (read from the
    outbox the job writes)."""
    _, outbox = _alert_run(spark, folder, "threshold_alert_stream")
    return outbox.select("name", "date", "close", "priceConfig", "timestampConfig", "body")


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox itself: batch id, ticker, subject and body of every notification."""
    _, outbox = _alert_run(spark, folder, "alert_outbox")
    return outbox.select("batch_id", "name", "subject", "body", "date", "close", "priceConfig", "timestampConfig")


def live_close_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every live quote's ticker, time and close, appended to a feed table."""
    ensure_utc(spark)
    run = run_folder(spark, "live_close_feed")
    raw = read_stream(spark, _quotes_topic(spark, folder), starting="earliest")
    d = decode_quotes(raw, with_parsed=True, fields=_QUOTE_FIELDS)
    out = d.where("parsed").select("src_partition", "src_offset", "name", "date", "close")
    _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/out", out)


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest quote of every ticker, kept up to date in state as quotes arrive."""
    ensure_utc(spark)
    run = run_folder(spark, "latest_quote_per_symbol")
    raw = read_stream(spark, _quotes_topic(spark, folder), starting="earliest")
    d = decode_quotes(raw, fields=_QUOTE_FIELDS).where(
        F.col("name").isNotNull() & F.col("date").isNotNull())
    agg = d.groupBy("name").agg(F.max(F.struct("date", "src_partition", "src_offset", "close")).alias("m"))
    out = agg.select("name", F.col("m.date").alias("date"), F.col("m.close").alias("close"),
                     F.col("m.src_partition").alias("q_partition"), F.col("m.src_offset").alias("q_offset"))
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{run}/log")), f"{run}/checkpoint")
    log = _read_or_empty(spark, f"{run}/log", out.withColumn("batch_id", F.lit(0).cast("long")))
    return latest_from_log(log, ["name"])


def streaming_current_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's current threshold, updated as rules arrive; a redelivered rule counts once."""
    ensure_utc(spark)
    run = run_folder(spark, "streaming_current_threshold")
    view = Snapshots(f"{run}/thresholds", "name string, priceConfig double, timestampConfig timestamp, rules long")
    raw = read_stream(spark, _rules_topic(spark, folder), starting="earliest")
    _run(raw.writeStream.foreachBatch(current_threshold_writer(view)), f"{run}/checkpoint")
    return view.read(spark)


def streaming_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running match counts per rule: each micro-batch's new pairs are counted per rule into
    the batch's own folder; the totals are the sums over batches."""
    ensure_utc(spark)
    run = run_folder(spark, "streaming_match_counts")
    q = quote_stream(read_stream(spark, _quotes_topic(spark, folder), starting="earliest"))
    r = rule_stream(read_stream(spark, _rules_topic(spark, folder), starting="earliest"))
    matches = alert_matches(q, r)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("r_partition", "r_offset", "name", "priceConfig")
         .agg(F.count(F.lit(1)).alias("matches"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(_batch_folder(f"{run}/counts", batch_id)))

    _run(matches.writeStream.foreachBatch(write), f"{run}/checkpoint")
    like = spark.createDataFrame([], "r_partition int, r_offset long, name string, priceConfig double, "
                                     "matches long, first_date timestamp, last_date timestamp, batch_id long")
    counts = _read_or_empty(spark, f"{run}/counts", like)
    return (counts.groupBy("r_partition", "r_offset", "name", "priceConfig")
            .agg(F.sum("matches").cast("long").alias("matches"), F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date")))


def quote_archive_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the quote topic from the earliest offset into an archive table, each valid
    message once, and quarantine bad messages with their reason; returns this run's rows.

    A micro-batch takes files of ``ARCHIVE_BATCH`` in all, or ``max_files_per_trigger`` files."""
    ensure_utc(spark)
    run = run_folder(spark, "quote_archive_ingest")
    raw = read_stream(spark, _quotes_topic(spark, folder), starting="earliest",
                      max_per_trigger=max_files_per_trigger, max_bytes=ARCHIVE_BATCH)
    writer = archive_writer(f"{run}/archive", f"{run}/rejects", FileRanges(tables.stock_archive(spark, folder)))
    _run(raw.writeStream.foreachBatch(writer), f"{run}/checkpoint")
    like = spark.createDataFrame([], "src_partition int, src_offset long, date date, open decimal(10,6), "
                                     "high decimal(10,6), low decimal(10,6), close decimal(10,6), "
                                     "adjclose decimal(10,6), volume int, name string, batch_id long")
    return _read_or_empty(spark, f"{run}/archive", like).drop("batch_id")


def archive_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the quote topic, stop, and resume from the checkpoint with what piled up in an
    outage. Returns the archive with the run that stored each row; bad messages of both runs go
    to one quarantine."""
    ensure_utc(spark)
    root = run_folder(spark, "archive_resume")
    for run, topic in enumerate(delivered_topics(spark, folder, "quote", "data"), start=1):
        raw = read_stream(spark, topic, starting="earliest", max_bytes=ARCHIVE_BATCH)
        writer = archive_writer(f"{root}/archive", f"{root}/rejects", None, run)
        _run(raw.writeStream.foreachBatch(writer), f"{root}/checkpoint")
    like = judged_messages(tables.quote_messages(spark, folder)).withColumn("run", F.lit(1))
    return _read_or_empty(spark, f"{root}/archive", like).select(
        "src_partition", "src_offset", "run", "date", "open", "high", "low", "close", "adjclose", "volume", "name")


def alert_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over the stored topics, stop, and resume from its saved state with what piled up in an outage.

    Returns the outbox with the run that sent each notification. Old rules match new quotes and new rules match old
    quotes, but no pair of the first run is met again."""
    ensure_utc(spark)
    root = run_folder(spark, "alert_resume")
    deliveries = zip(delivered_topics(spark, folder, "quote", "data"), delivered_topics(spark, folder, "rule", "config"))
    for run, (quotes, rules) in enumerate(deliveries, start=1):
        q = quote_stream(read_stream(spark, quotes, starting="earliest"))
        r = rule_stream(read_stream(spark, rules, starting="earliest"))
        _run(alert_matches(q, r).writeStream.foreachBatch(outbox_writer(f"{root}/outbox/run={run}")), f"{root}/checkpoint")
    like = spark.createDataFrame([], "run int, name string, date timestamp, close double, priceConfig double, "
                                     "timestampConfig timestamp, body string")
    return _read_or_empty(spark, f"{root}/outbox", like).select(like.columns)


def admitted_messages(spark: SparkSession, deliveries: list[tuple[Topic, Topic]]) -> DataFrame:
    """``side`` (``quote`` or ``rule``), ``src_partition`` and ``src_offset`` of the messages that
    pass the alert job's watermarks.

    The job's own watermark steps run over the quote and rule topics of each delivery in turn,
    resuming from one checkpoint, so that a delivery meets the watermarks that earlier ones left.
    """
    root = run_folder(spark, "admitted_messages")
    for quotes, rules in deliveries:
        q = quote_stream(read_stream(spark, quotes, starting="earliest")).select(
            F.lit("quote").alias("side"), F.col("q_partition").alias("src_partition"),
            F.col("q_offset").alias("src_offset"))
        r = rule_stream(read_stream(spark, rules, starting="earliest")).select(
            F.lit("rule").alias("side"), F.col("r_partition").alias("src_partition"),
            F.col("r_offset").alias("src_offset"))
        admitted = q.unionByName(r)
        _file_sink(admitted, f"{root}/out", f"{root}/checkpoint")
    return _read_or_empty(spark, f"{root}/out", admitted)


def _with_lateness(spark: SparkSession, folder: str, side: str, messages: DataFrame) -> DataFrame:
    """``messages`` with ``late``: true for those that the alert job's watermarks drop when the
    stored topics are followed by the backlog of an outage."""
    deliveries = list(zip(delivered_topics(spark, folder, "quote", "data"), delivered_topics(spark, folder, "rule", "config")))
    admitted = (admitted_messages(spark, deliveries).where(F.col("side") == side)
                .select("src_partition", "src_offset", F.lit(False).alias("late")).distinct())
    return (messages.join(admitted, ["src_partition", "src_offset"], "left")
            .withColumn("late", F.coalesce("late", F.lit(True))))


def quote_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote that could match a rule, and whether it came too late for the alert job,
    which waits one day for quotes."""
    ensure_utc(spark)
    delivered = tables.quote_messages(spark, folder).unionByName(tables.read_table(spark, folder, "quote_backlog"))
    quotes = distinct_quotes(delivered, keep=["timestamp"], fields=_QUOTE_FIELDS).where(
        F.col("name").isNotNull() & F.col("close").isNotNull())
    return _with_lateness(spark, folder, "quote", quotes.withColumnRenamed("timestamp", "msg_timestamp"))


def rule_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with a ticker and a threshold, and whether it came too late for the alert job,
    which waits one second for rules."""
    ensure_utc(spark)
    delivered = tables.rule_messages(spark, folder).unionByName(tables.read_table(spark, folder, "rule_backlog"))
    rules = distinct_rules(delivered, keep=["timestamp"], fields=["name", "priceConfig", "timestampConfig"]).where(
        F.col("name").isNotNull() & F.col("priceConfig").isNotNull())
    return _with_lateness(spark, folder, "rule", rules.withColumnRenamed("timestamp", "msg_timestamp"))


def late_quote_drops(spark: SparkSession, folder: str) -> DataFrame:
    """The quotes that the alert job drops as too late once the backlog of an outage arrives."""
    return quote_watermark(spark, folder).where("late").drop("late")
