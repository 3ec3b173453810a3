"""Operators over raw topic messages: decoding, de-duplication and data-quality reports.

A message is identified by its (partition, offset). The broker may deliver the same message
twice; such rows are identical copies, so de-duplication keeps any one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertape.functions import json_codec as J
from tickertape.schemas import QUOTE_PRICE_FIELDS, QUOTE_SCHEMA, RULE_SCHEMA


def _decode(messages: DataFrame, schema: StructType, fields: list[str] | None, keep: list[str] | None,
            with_parsed: bool, as_written: bool = False) -> DataFrame:
    """The fields of ``schema`` (or those named by ``fields``) read from the message values."""
    wanted = [f for f in schema.fields if fields is None or f.name in fields]
    # The one-element explode makes the parse a column that later steps read. Otherwise the
    # optimizer copies it into each field and into filters pushed beneath it.
    rows = messages.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        *[F.col(c) for c in (keep or [])], J.message_text(F.col("value")).alias("_text"),
        F.explode(F.array(J.parse_fields(J.message_text(F.col("value")), wanted))).alias("_parsed"))
    rows = rows.withColumn("_fields", J.only_object(F.col("_parsed")))

    def read(name: str, reader) -> Column:
        # As NULL fields never come from a text without an object, only objects are read again.
        text = F.when(F.col("_fields").isNotNull(), F.col("_text"))
        return reader(F.col("_fields")[name], J.as_variant(text, name))

    out = [read(f.name, _READERS[f.dataType.typeName()]).alias(f.name) for f in wanted]
    if with_parsed:
        out.append(F.col("_fields").isNotNull().alias("parsed"))
    if as_written:
        out.append(F.struct(*[read(p, J.price_as_written).alias(p) for p in QUOTE_PRICE_FIELDS],
                            read("volume", J.beyond_long).alias("huge_volume")).alias("as_written"))
    return rows.select("src_partition", "src_offset", *(keep or []), *out)


_READERS = {"string": J.text_value, "double": J.double_value, "long": J.whole_value, "timestamp": J.time_value}


def decode_quotes(messages: DataFrame, keep: list[str] | None = None, with_parsed: bool = False,
                  fields: list[str] | None = None, as_written: bool = False) -> DataFrame:
    """Parse quote messages into the flat eight-column quote schema.

    Returns ``src_partition, src_offset`` and the fields ``date, open, high, low, close,
    adjClose, volume, name``, or only those named by ``fields``. ``keep`` names further message
    columns to carry along, ``with_parsed`` adds ``parsed``, true when the value is a JSON
    object, and ``as_written`` adds a struct of that name: prices rounded from their written
    digits, and ``huge_volume``, true for a volume beyond 64 bits. One row per input row; repeated deliveries are not removed here.
    """
    return _decode(messages, QUOTE_SCHEMA, fields, keep, with_parsed, as_written)


def decode_rules(messages: DataFrame, keep: list[str] | None = None, with_parsed: bool = False,
                 fields: list[str] | None = None) -> DataFrame:
    """Parse threshold messages into ``src_partition, src_offset, name, priceTypeConfig,
    conditionConfig, priceConfig, timestampConfig``."""
    return _decode(messages, RULE_SCHEMA, fields, keep, with_parsed)


def distinct_quotes(quote_messages: DataFrame, keep: list[str] | None = None, with_parsed: bool = False,
                    fields: list[str] | None = None) -> DataFrame:
    """Decoded quotes, one row per message. Only the decoded fields that are used later are
    shuffled, never a message body."""
    return (decode_quotes(quote_messages, keep, with_parsed, fields)
            .dropDuplicates(["src_partition", "src_offset"]))


def distinct_rules(rule_messages: DataFrame, keep: list[str] | None = None, with_parsed: bool = False,
                   fields: list[str] | None = None) -> DataFrame:
    return (decode_rules(rule_messages, keep, with_parsed, fields)
            .dropDuplicates(["src_partition", "src_offset"]))


def quotes_for_join(quote_messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decoded quotes that can take part in the alert join, projected to what the join needs so
    any shuffle and join state stay small. Repeated deliveries stay only if not ``distinct``."""
    read = distinct_quotes if distinct else decode_quotes
    q = read(quote_messages, fields=["name", "date", "close"])
    return (q.where(F.col("name").isNotNull() & F.col("close").isNotNull())
            .select(F.col("src_partition").alias("q_partition"), F.col("src_offset").alias("q_offset"),
                    "name", "date", "close"))


def rules_for_join(rule_messages: DataFrame) -> DataFrame:
    """Distinct decoded rules with a ticker and a threshold."""
    r = distinct_rules(rule_messages, fields=["name", "priceConfig", "timestampConfig"])
    return (r.where(F.col("name").isNotNull() & F.col("priceConfig").isNotNull())
            .select(F.col("src_partition").alias("r_partition"), F.col("src_offset").alias("r_offset"),
                    "name", "priceConfig", "timestampConfig"))


def ingest_audit(quote_messages: DataFrame) -> DataFrame:
    """Every delivery with its envelope beside the parsed record (no de-duplication)."""
    d = decode_quotes(quote_messages, keep=["topic", "timestamp"], with_parsed=True, fields=["name", "date", "close"])
    return d.select("topic", "src_partition", "src_offset", F.col("timestamp").alias("msg_timestamp"),
                    "parsed", "name", "date", "close")


def envelope(messages: DataFrame) -> DataFrame:
    """Envelope columns and the value as text: what a topic subscription exposes."""
    return messages.select("topic", F.col("partition").alias("src_partition"),
                           F.col("offset").alias("src_offset"), F.col("timestamp").alias("msg_timestamp"),
                           J.message_text(F.col("value")).alias("value_text"))


def duplicate_delivery_report(quote_messages: DataFrame) -> DataFrame:
    """Per partition: deliveries, distinct messages, redelivered offsets and offsets whose value
    bytes were also published at another position (producer resends).

    Values are compared by their SHA-256 digest, so no message body is shuffled.
    """
    per_pos = (quote_messages.select("partition", "offset", F.sha2("value", 256).alias("digest"))
               .groupBy("partition", "offset")
               .agg(F.count(F.lit(1)).alias("n"), F.first("digest", ignorenulls=True).alias("digest")))
    # Positions per digest and partition; a digest at two or more positions is a resend.
    per_value = (per_pos.where(F.col("digest").isNotNull()).groupBy("digest", "partition")
                 .agg(F.count(F.lit(1)).alias("k")))
    repeated = per_value.groupBy("digest").agg(F.sum("k").alias("positions")).where(F.col("positions") > 1)
    resent = (per_value.join(repeated, "digest", "left_semi")
              .groupBy("partition").agg(F.sum("k").alias("resent")))
    base = (per_pos.groupBy("partition")
            .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("n") > 1, True)).alias("redelivered")))
    return (base.join(resent, "partition", "left")
            .select(F.col("partition").alias("src_partition"), "deliveries", "messages", "redelivered",
                    F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent")))


def _quality_counts(decoded: DataFrame, topic: str, price: str, time: str) -> DataFrame:
    obj = F.col("parsed")
    return (decoded.groupBy("src_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(~obj, True)).alias("malformed"),
                 F.count(F.when(obj & F.col("name").isNull(), True)).alias("no_name"),
                 F.count(F.when(obj & F.col(price).isNull(), True)).alias("no_price"),
                 F.count(F.when(obj & F.col(time).isNull(), True)).alias("no_time"))
            .select(F.lit(topic).alias("topic"), "*"))


def malformed_message_report(quote_messages: DataFrame, rule_messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, undecodable ones, and objects lacking a ticker,
    price or time. Each distinct message counts once."""
    q = distinct_quotes(quote_messages, with_parsed=True, fields=["name", "date", "close"])
    r = distinct_rules(rule_messages, with_parsed=True)
    return _quality_counts(q, "data", "close", "date").unionByName(
        _quality_counts(r, "config", "priceConfig", "timestampConfig"))


# Leading or trailing white space in a ticker: ASCII and Unicode spaces and separators.
_EDGE_SPACE = "[\\s\\p{Z}\\u0085\\u001c-\\u001f]"


def normal_name(name: Column) -> Column:
    """A ticker's normal form: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(name, f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", ""))


def symbol_name_variants(quote_messages: DataFrame, rule_messages: DataFrame) -> DataFrame:
    """Tickers written several ways across quotes and rules."""
    q = distinct_quotes(quote_messages, fields=["name"])
    r = distinct_rules(rule_messages, fields=["name"])
    names = q.select("name").unionByName(r.select("name")).where(F.col("name").isNotNull())
    # Count per raw spelling first: the second grouping then sees one row per spelling.
    per_spelling = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    grouped = (per_spelling.withColumn("norm_name", normal_name(F.col("name")))
               .groupBy("norm_name")
               .agg(F.array_sort(F.collect_list("name")).alias("spellings"),
                    F.sum("n").alias("messages")))
    return grouped.where(F.size("spellings") >= 2).select("norm_name", "spellings",
                                                          F.col("messages").cast("long"))

