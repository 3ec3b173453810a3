"""Mixing sources to target weights along a training run, with DataFrame functions only.

Each source has a weight schedule over the run, time going from 0 to 1. Its integral up to a time,
scaled to the source's target, is the number of words the run has asked of the source by then.
Inverting that demand gives every document of the source its position: the time at which the words
before it have been used up. Sorting all documents by position, by ranges, gives the training order.

A source is dealt to buckets by a hash of the documents, and running sums go over buckets first and
then within each, so a source that holds most of the rows is still many tasks' work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# How a source's weight changes from the start to the end of the run, by rank like the weights:
# 0.5 means from half to one and a half times its mean. The first sources are phased out for the last.
TILTS = (-0.25, 0.25, 0.5)
MAX_REPEATS = 3
BUCKETS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``target`` words and ``tilt`` for each row of ``(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size. No
    target exceeds ``max_repeats`` times its source's size; what is cut off is shared by weight
    among the others. In the order of cap per weight, the capped sources come first, so one pass
    of running sums over the sources settles it.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.select("source", "source_size", pick(weights).alias("weight"), pick(tilts).alias("tilt"),
                           (F.lit(float(max_repeats)) * F.col("source_size")).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Words per unit of weight, were all sources before this one capped. It is highest at the first that is not.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    shared = ranked.withColumn("share", share).withColumn("capped", F.col("cap") <= F.col("weight") * F.col("share"))
    level = F.max(F.when(~F.col("capped"), F.col("share"))).over(everything)
    return shared.withColumn("level", level).select(
        "source", "source_size", "tilt", F.when(F.col("capped"), F.col("cap"))
        .otherwise(F.col("weight") * F.col("level")).alias("target"))


def time_of(used: Column, tilt: Column) -> Column:
    """When a source with a linear schedule has been asked for the share ``used`` of its target.

    The weight at time t is 1 + tilt * (2t - 1), its integral t + tilt * (t*t - t); this solves
    that for t in the form that also holds for tilt 0.
    """
    rest = 1 - tilt
    return 2 * used / (rest + F.sqrt(rest * rest + 4 * tilt * used))


def _reached(words: Column) -> Column:
    """When the run has used so many words of a source whose ``target`` and ``tilt`` the row holds."""
    return time_of(F.least(F.try_divide(words, F.col("target")), F.lit(1.0)), F.col("tilt"))


def training_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
                  max_repeats: int = MAX_REPEATS, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """How often, and from when on, the run uses each document.

    Returns ``doc_id, source, size, source_size, target, repeats, taken, position, begin, tilt, text_key``. A
    source is gone through in hashed order, again from the start while its target lasts, and the
    document at which the target ends is used if more than half of it fits. ``begin`` counts the
    source's words before the document; ``position`` is the time of its first use, null if it is
    not used. Texts without words have size 0 and are never used. A null source is a source.
    Repeated rows count as documents of their own.
    """
    hashed = F.xxhash64(F.col(doc_id).cast("string"), F.lit("order"))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_key"), hashed.alias("place"), F.shiftrightunsigned(hashed, 56).cast("int").alias("bucket"))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, tilts,
                             max_repeats)
    # Buckets in hashed order: the words of a source before each of its buckets.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("its_source"), F.col("bucket").alias("its_bucket"), "start", "source_size", "target", "tilt")
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.expr("source <=> its_source AND bucket = its_bucket"))
    begin = F.col("start") + F.col("inside")
    laps = F.floor(F.try_divide("target", "source_size"))
    rest = F.col("target") - laps * F.col("source_size")
    repeats = laps + F.when((F.col("size") > 0) & (begin + F.col("size") / 2 < rest), 1).otherwise(0)
    return placed.withColumn("repeats", F.when(F.col("size") > 0, repeats).otherwise(0).cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"),
        F.when(F.col("repeats") > 0, _reached(begin)).alias("position"),
        begin.alias("begin"), "tilt", "text_key")


def planned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training plan of all documents, in training order; those not used come first."""
    plan = training_plan(read_texts(spark, folder, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken", "repeats", "position") \
        .orderBy("position", "doc_id")


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` as the run reads them: every use of a document is a row, sorted by its position.

    All columns are kept. Rows with one id, or none, are told apart by their sources and texts. Of rows that
    agree in all three, one is used as often as the plan says for all of them.
    """
    plan = training_plan(docs, doc_id=doc_id, text=text, source=source, **options).where("repeats > 0")
    uses = plan.select(F.struct("doc_id", "source", "text_key").alias("used"), F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("lap"),
                       "begin", "source_size", "target", "tilt")
    at = _reached(F.col("begin") + F.col("lap") * F.col("source_size"))
    uses = uses.select("used", F.struct(at.alias("at"), F.col("used.doc_id").alias("id"), "lap").alias("use"))
    key = F.struct(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.xxhash64(text).alias("text_key"))
    # One row stands for all that agree, so each of their uses is joined once.
    rows = docs.select(F.struct(*map(F.col, docs.columns)).alias("row"), key.alias("used")) \
        .withColumn("copy", F.row_number().over(Window.partitionBy("used").orderBy("used"))).where("copy = 1").drop("copy")
    return rows.join(uses, "used").orderBy("use").select([F.col("row")[name].alias(name) for name in docs.columns])
