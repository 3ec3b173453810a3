"""Near-duplicate documents by SimHash, found by hashing the variants around each fingerprint.

Two fingerprints within 3 bits differ in at most one bit of their left or of their right half.
Every fingerprint therefore emits all variants within half the radius (one bit) of each half.
A half and its neighbour in one bit share a key, the half without that bit, so 2 x 32 keys
stand for all variants. Fingerprints that meet at a key are verified by their full distance.
Each key passes on a spanning set of its links, not all pairs, so a large group of copies adds
links in proportion to its size. The links are then joined into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts, text_digest, utf8
from tickertape.session import stored

SHINGLE = 3
RADIUS = 3
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's runs of ``shingle`` words, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_bits += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and its SimHash ``code`` as a signed long."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["doc_id", "code"])

    return docs.select(doc_id, text).mapInArrow(hashed, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, code long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Signed numbers would have the bits of their absolute value counted.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits that connect all the codes such links can connect.

    Walks from code to code. Each step compares one code with those not reached yet and links
    the ones that are near, so every code is reached by one link at most.
    """
    left, right, rest = [], [], codes
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            code = reached.pop()
            near = _distance(rest, code) <= radius
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            left.append(np.full(len(found), code))
            right.append(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _verified_links(rows: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of each run of rows with equal keys; ``rows`` holds bit, half and code."""
    edges = np.flatnonzero(np.r_[True, (np.diff(rows[:2]) != 0).any(axis=0), True])
    starts, sizes = edges[:-1], np.diff(edges)
    pairs = starts[sizes == 2]
    a, b = rows[2, pairs], rows[2, pairs + 1]
    near = _distance(a, b) <= radius
    groups = [_spanning_links(rows[2, at:at + size], radius)
              for at, size in zip(starts[sizes > 2], sizes[sizes > 2])]
    return [(a[near], b[near]), *groups]


def links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``code`` values within ``radius`` (at most 3) bits."""
    if not 0 <= radius <= 3:
        raise ValueError("variants of one bit in each half find distances of at most 3")
    variants = codes.select("code", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "bit", F.expr("code & if(bit < 32, 4294967295, -4294967296) & ~shiftleft(1L, bit)").alias("half"), "code")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # the last key's rows, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, [column.cast(pa.int64()).to_numpy() for column in batch.columns]], axis=1)
            if not rows.shape[1]:
                continue
            last = int(np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0)))
            held, rows = rows[:, last:], rows[:, :last]
            if last:
                yield as_batch(_verified_links(rows, radius))
        if held.shape[1]:
            yield as_batch(_verified_links(held, radius))

    def as_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return variants.repartition("bit", "half").sortWithinPartitions("bit", "half").mapInArrow(verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a, b)``, ``node`` and ``root``, the smallest node it can reach.

    Each round ties every node's larger neighbours to its smallest neighbour, then its smaller
    ones, until nothing changes. A round's links go to the shared folder.
    """
    def with_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a").withColumn("least", F.least("a", "least"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = with_least(stored(larger, "links"))
        pairs = stored(tied.select("a", F.col("least").alias("b")).unionByName(
            tied.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def with_roots(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows of distinct ``code`` values with a ``root``, which all codes that links connect share."""
    roots = components(links(distinct.select("code"), radius))
    return distinct.join(roots, F.col("code") == F.col("node"), "left").select(
        *distinct.columns, F.coalesce("root", "code").alias("root"))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                     radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; the component
    id is the smallest doc_id reachable over links. A null or empty text, and one without words,
    has fingerprint zero and is linked like any other. Repeated rows each give a row. A null
    doc_id takes part, but names a component only if no other id can.
    """
    codes = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    # One row per distinct fingerprint: exact copies meet here, before anything is compared.
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("least_id"))
    rooted = with_roots(distinct, radius)
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return codes.join(named.select("code", "component_id"), "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return near_copy_groups(read_texts(spark, folder, "documents"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, with all columns.

    A row without an id stays if no row of its group has one. Of different texts with the kept id, or without
    any, the one with the smallest digest stays. Rows that repeat it are copies too, and one of them stays.
    """
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), text_digest(text).alias("digest"))
    codes = fingerprints(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text")
    distinct = stored(codes, "fingerprints").groupBy("code").agg(F.min("doc_id").alias("least"))
    kept = with_roots(distinct).groupBy("root").agg(F.min("least").alias("kept")).select("kept")
    rows = docs.select(F.struct(*map(F.col, docs.columns)).alias("row"), key.alias("key"))
    same = F.col("key.id").eqNullSafe(F.col("kept.id")) & F.col("key.digest").eqNullSafe(F.col("kept.digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["key"]).select(
        *(F.col("row")[name].alias(name) for name in docs.columns))
