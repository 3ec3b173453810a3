"""Topic transports: the message broker, or Parquet folders in the broker's row layout.

Both transports expose the same columns (``key, value, topic, partition, offset, timestamp,
timestampType``), so every operator downstream is the same for either. The broker path uses
Spark's Kafka source and sink (the ``spark-sql-kafka`` package must be on the classpath);
the folder path is a drop-in for environments without a broker and for replays of stored
topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.numbering import numbered
from tickertape.schemas import MESSAGE_SCHEMA
from tickertape.session import run_folder

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``servers`` for a broker, else ``folder`` (Parquet files, matched
    by ``glob`` inside it). ``folder`` may be a pattern for several folders below ``root``."""
    name: str
    servers: str | None = None
    folder: str | None = None
    glob: str | None = None
    partitions: int = 2
    root: str | None = None


def read_stream(spark: SparkSession, topic: Topic, *, starting: str = "latest",
                fail_on_data_loss: bool = False, max_per_trigger: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream.

    ``starting`` is where a query without a checkpoint begins (``latest`` or ``earliest``);
    a restarted query always resumes from its checkpoint. Offsets that the broker no longer
    holds are skipped instead of failing the query unless ``fail_on_data_loss``.
    ``max_per_trigger`` bounds the messages (broker) or files (folder) taken per micro-batch;
    ``max_bytes``, for folders only, bounds the size of the files instead of their number.
    """
    if topic.servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.servers)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*MESSAGE_COLUMNS)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    if topic.root:
        reader = reader.option("basePath", topic.root)
    # A folder has no broker offsets: a new subscription reads the files present, and the
    # checkpoint records which files were taken so a restart resumes after them.
    return reader.parquet(topic.folder).select(*MESSAGE_COLUMNS)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything currently on a topic, as a batch."""
    if topic.servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                .option("subscribe", topic.name).option("startingOffsets", "earliest")
                .option("endingOffsets", "latest").load().select(*MESSAGE_COLUMNS))
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.folder).select(*MESSAGE_COLUMNS)


def as_messages(df: DataFrame, topic: Topic) -> DataFrame:
    """Rows with ``key`` and ``value`` (text or bytes, and optionally ``partition``) in the
    broker's layout. Without a given partition, the key picks one, so one ticker's messages
    stay in order on one partition. Offsets are unique and grow within each task; writing to a
    folder replaces them."""
    cols = df.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    part = F.col("partition").cast("int") if "partition" in cols else \
        F.pmod(F.hash(F.col("key")), F.lit(topic.partitions)).cast("int")
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(topic.name).alias("topic"), part.alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def next_offsets(spark: SparkSession, topic: Topic) -> DataFrame:
    """``partition, next``: the first offset behind the stored messages of each partition of a folder topic."""
    try:
        stored = read_batch(spark, topic)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "partition int, next long")
    return stored.groupBy("partition").agg((F.max("offset") + 1).alias("next"))


def write_batch(df: DataFrame, topic: Topic) -> None:
    """Publish rows with ``key``/``value`` (and optionally ``partition``) to a topic."""
    if topic.servers:
        cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
        if "partition" in df.columns:
            cols.append(F.col("partition").cast("int").alias("partition"))
        (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
         .option("topic", topic.name).save())
        return
    # Offsets follow the order in which the tasks hold the messages. Storing these first keeps that order fixed.
    spark, staged = df.sparkSession, run_folder(df.sparkSession, "publish")
    as_messages(df, topic).sortWithinPartitions("partition", "offset") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(staged)
    rows = numbered(spark.read.parquet(staged).withColumn("task", F.shiftright("row", 33)), "partition", "task", "row", "place")
    messages = rows.join(F.broadcast(next_offsets(spark, topic)), "partition", "left").withColumn(
        "offset", F.col("place") + F.coalesce("next", F.lit(0)))
    messages.select(*MESSAGE_COLUMNS).write.mode("append").partitionBy("partition").parquet(topic.folder)
