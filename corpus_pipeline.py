"""From raw documents to packed training rows, one stored table per stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it kept, and the
folder of stored tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickertape.llm import near_copies, packing, phrase_index, quality_rules, source_mix
from tickertape.llm.texts import in_written_order, read_texts
from tickertape.session import run_folder, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold ten words in a row of a benchmark item."""
    return phrase_index.without_overlap(docs, read_texts(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their targets, in training order."""
    return source_mix.mixed(docs)


def pack_rows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into training rows, numbered in training order."""
    return packing.packed(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS),
                          packing.as_uri(run_folder(spark, "packed")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token packing", pack_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed rows."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
