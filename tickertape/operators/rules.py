"""Threshold submissions from the page: validation, typed rules and rule messages.

A submission is accepted when it names a ticker and its body, ignoring JSON white space
around it, is one JSON number literal with a finite value (``12``, ``-5``, ``1e3``, ``0``).
``NaN``, ``Infinity``, quoted numbers, arrays, decimal commas and empty text are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.json_codec import to_json_text
from tickertape.functions.text import JSON_NUMBER_PATTERN, iso_millis, strip_json_space
from tickertape.schemas import RULE_TOPIC

RULE_PARTITION = 0


def judge_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions with ``price`` (the parsed number) and ``reason`` (NULL when accepted)."""
    body = strip_json_space(F.col("body"))
    is_number = body.rlike(JSON_NUMBER_PATTERN)
    price = F.when(is_number, body.try_cast("double"))
    reason = (F.when(F.col("name").isNull(), F.lit("no_name"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~is_number, F.lit("not_a_number"))
              .when(price.isNull() | (F.abs(price) == F.lit(float("inf"))), F.lit("not_finite")))
    return submissions.withColumn("price", price).withColumn("reason", reason)


def build_rules(submissions: DataFrame) -> DataFrame:
    """Typed rule rows for the accepted submissions (double submissions each give a row)."""
    j = judge_submissions(submissions).where(F.col("reason").isNull())
    return j.select("submission_id", "name", F.col("price").alias("priceConfig"),
                    F.col("received_at").alias("timestampConfig"))


def submission_rejects(submissions: DataFrame) -> DataFrame:
    j = judge_submissions(submissions).where(F.col("reason").isNotNull())
    return j.select("submission_id", "name", "body", "reason")


def rule_messages_from_submissions(submissions: DataFrame) -> DataFrame:
    """Rule messages for the accepted submissions, bound for partition 0 of the rule topic."""
    rules = build_rules(submissions)
    value = to_json_text(F.col("name"), F.col("priceConfig"),
                         iso_millis(F.col("timestampConfig")).alias("timestampConfig"))
    return rules.select("submission_id", F.lit(RULE_TOPIC).alias("topic"),
                        F.lit(RULE_PARTITION).alias("msg_partition"), value.alias("value"))
