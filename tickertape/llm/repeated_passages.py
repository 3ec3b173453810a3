"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of each text: every byte shifts the hash by four bits and adds the
byte's random number, so it depends on the last eight bytes alone. Read at the end of each word, the
smallest hash of every six words in a row marks a border. Borders are therefore never more than six
words apart, and an insertion moves only those near it. A chunk runs from a border to the first one a
certain number of words later. Chunks overlap, so wherever a shared passage begins and ends, it holds
a whole chunk, which has the same digest in every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.texts import WHITE_SPACE, read_texts, text_key, utf8
from tickertape.session import stored

GEAR = np.random.default_rng(16).integers(0, 1 << 32, 256, dtype=np.uint32)
REACH = 8  # bytes that the hash depends on: at most the last four words
SPREAD = 6
MIN_WORDS = 50
SPACES = np.isin(np.arange(256), list(WHITE_SPACE))

# A chunk with more than this share of all chunks is matched where it lies; there are fewer than 10,000 such digests.
COMMON_SHARE = 1e-4

CHUNKS = "doc_id {id}, text_key int, start int, stop int, digest long"


def row_key(text: bytes) -> int:
    """Tells apart the few rows that have one id and different texts."""
    return text_key(text) >> 32


def chunk_words(min_words: int) -> int:
    """The least length of a chunk, such that every passage of ``min_words`` words holds a whole one.

    The first words of a passage, whose hash depends on what precedes them, and the way to its first border
    take up to ``SPREAD + 2`` words. The chunk's last border comes up to ``SPREAD - 1`` words late, and has to lie
    ``SPREAD`` words before the passage ends, where what follows has no say in the choice of borders.
    """
    if min_words <= 3 * SPREAD + 1:
        raise ValueError(f"passages need more than {3 * SPREAD + 1} words")
    return min_words - 3 * SPREAD - 1


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of each word, and the byte after its last."""
    space = SPACES[np.frombuffer(text, np.uint8)]
    return (np.flatnonzero(~space & np.append(True, space[:-1])),
            np.flatnonzero(~space & np.append(space[1:], True)) + 1)


def borders(spaced: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """The words before which a chunk may begin or end, the text's two ends included."""
    rolled = np.zeros(len(word_ends), np.uint32)
    for back in range(REACH):
        rolled += GEAR[spaced[word_ends - 1 - back]] << np.uint32(4 * back)
    least = np.lib.stride_tricks.sliding_window_view(rolled, SPREAD).argmin(axis=1)
    return np.unique(np.concatenate([[0], least + np.arange(len(least)), [len(word_ends)]]))


def text_chunks(text: bytes, least: int) -> tuple[np.ndarray, ...] | None:
    """The first word, the word after the last, and the digest of a text's chunks; None if it has too few words."""
    begins, ends = word_places(text)
    if len(begins) < max(least, SPREAD):
        return None
    # White space of any kind and length counts as one space.
    spaced = b" " * REACH + b" ".join(text.split())
    word_ends = np.cumsum(ends - begins + 1) + REACH - 1
    border = borders(np.frombuffer(spaced, np.uint8), word_ends)
    first = border[border <= len(begins) - least]
    after = border[np.searchsorted(border, first + least)]
    if after[-1] < len(begins):  # one more, up to the end of the text
        first, after = np.append(first, first[-1]), np.append(after, len(begins))
    spans = zip((word_ends - ends + begins)[first].tolist(), word_ends[after - 1].tolist())
    digests = np.array([xxhash.xxh3_64_intdigest(spaced[a:b]) for a, b in spans], np.uint64).view(np.int64)
    return first, after, digests


def chunks(docs: DataFrame, least: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every chunk of at least ``least`` words of every document: its place, counted in words, and its digest."""
    def as_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        counts = [len(found[0]) for _, _, found in rows]
        places = [np.concatenate(column) for column in zip(*(found for _, _, found in rows))]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat([row for row, _, _ in rows], counts))),
             pa.array(np.repeat([key for _, key, _ in rows], counts).astype(np.int32)),
             *(pa.array(place.astype(np.int32)) for place in places[:-1]), pa.array(places[-1])],
            ["doc_id", "text_key", "start", "stop", "digest"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for row, document in enumerate(utf8(batch.column(1))):
                found = text_chunks(document, least) if document else None
                if found is None:
                    continue
                rows.append((row, row_key(document), found))
                held += len(found[0])
                if held >= 200_000:
                    yield as_batch(batch, rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(batch, rows)

    return docs.where(F.col(doc_id).isNotNull()).select(doc_id, text) \
        .mapInArrow(cut, CHUNKS.format(id=docs.schema[doc_id].dataType.simpleString()))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages that a document with a smaller id has too.

    Returns ``doc_id, first_doc_id, start, n_words, text_key``: ``first_doc_id`` is the smallest id that holds
    a chunk of the passage, ``start`` the number of words before the passage. Every shared passage
    of ``min_words`` words or more is found, whatever white space parts its words. Shorter ones are found if they
    hold a chunk (``chunk_words``). A passage is listed from its first shared chunk to its last, so a few words at
    its ends may be missing; passages that overlap or touch are one. What repeats within one document alone is not listed.
    Null, empty and short texts have no passages. Rows that repeat an id with the same text count as one;
    documents without an id are left out.
    """
    found = stored(chunks(docs, chunk_words(min_words), doc_id, text), "chunks")
    shared = stored(found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
                                                F.count("*").alias("n")).where("first_doc_id < last_doc_id"), "shared-chunks")
    common = F.broadcast(shared.where(F.col("n") > COMMON_SHARE * found.count()).select("digest", "first_doc_id"))
    later = found.join(common, "digest").unionByName(
        found.join(common, "digest", "left_anti").join(shared.select("digest", "first_doc_id"), "digest")) \
        .where("doc_id > first_doc_id")
    order = Window.partitionBy("doc_id", "text_key").orderBy("start")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return later.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")) \
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("doc_id", "text_key", "passage").agg(
            F.min("first_doc_id").alias("first_doc_id"), F.min("start").cast("long").alias("start"),
            (F.max("stop") - F.min("start")).cast("long").alias("n_words")) \
        .select("doc_id", "first_doc_id", "start", "n_words", "text_key")


def without_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; all columns and rows stay."""
    cuts = passages.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "n_words"))).alias("cuts")) \
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("text_key", "cuts"))).alias("cuts"))
    rows = docs.select(F.struct(*map(F.col, docs.columns)).alias("row"))
    joined = rows.join(cuts, F.col("row")[doc_id].eqNullSafe(cuts["doc_id"]), "left").select("row", "cuts")
    names, at = docs.columns, docs.columns.index(text)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts = []
            for document, found in zip(columns[at].cast(pa.large_binary()).to_pylist(), batch.column(1).to_pylist()):
                places = dict(found or []).get(row_key(document)) if document else None
                if places:
                    begins, ends = word_places(document)
                    kept = [0, *(edge for place in places for edge in (
                        begins[place["start"]], ends[place["start"] + place["n_words"] - 1])), len(document)]
                    document = b"".join(document[a:b] for a, b in zip(kept[::2], kept[1::2]))
                texts.append(None if document is None else document.decode("utf-8", "ignore"))
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)


def repeated_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of all documents."""
    return repeated_passages(read_texts(spark, folder, "documents"))
