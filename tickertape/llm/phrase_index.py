"""Benchmark decontamination over a distributed positional inverted index.

The index is split by documents: a segment holds, for every term in its documents, the sorted
positions at which the term stands, counted through all of them. A phrase is looked up in each segment by its
rarest terms first. The positions of a term, moved back by its offset in the phrase, are the
places where the phrase may begin; the lists are intersected until none is left or all terms agree.
Segments are searched where they lie, so no posting is ever shuffled. Phrases are filed under the term that is rarest in
the whole index, so a segment without that term passes over all of them, and phrases with a term that no document holds are
not looked up at all. The others are looked up in blocks of bounded size, one pass over the index for each.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts, text_digest, utf8
from tickertape.session import stored

# A-Z become a-z, and every other ASCII character that is no letter or digit a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PHRASE_WORDS = 10
SEGMENT_SPAN = 1_000_000  # positions after which a segment is closed; a longer text has one of its own
GAP = 64  # free positions between documents, so that no phrase of at most as many words spans two
BLOCK = 200_000  # phrases searched in one pass over the index
# What a task holds at a time, however large its share of the table is. A segment takes about 5 MB.
DOCUMENTS_HELD, SEGMENTS_HELD = 1000, 4

INDEX = "segment string, doc_ids array<{id}>, n_words array<long>, terms array<binary>, counts array<int>, positions binary"
# Of one segment, the stretches of positions that matches cover, and which items were found in which documents.
MATCHES = "segment string, begins array<int>, ends array<int>, documents array<int>, items array<string>"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all rows, a segment in each row: its documents and their lengths, and its postings.

    ``positions`` holds the lists of all ``terms`` one after the other, each as a 32-bit number
    less the one before; ``counts`` are their lengths. A null text has no terms.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, numbers, words, held, id_type = [], [], {}, [], 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for key, document in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                terms = terms_of(document)
                ids.append(key)
                sizes.append(len(terms))
                words.append(np.array([numbers.setdefault(term, len(numbers)) for term in terms], np.int32))
                held += len(terms) + GAP
                if held >= SEGMENT_SPAN:
                    yield segment(ids, sizes, numbers, words, id_type)
                    ids, sizes, numbers, words, held = [], [], {}, [], 0
        if ids:
            yield segment(ids, sizes, numbers, words, id_type)

    def segment(ids, sizes, numbers, words, id_type) -> pa.RecordBatch:
        places = np.arange(sum(sizes)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
        words = np.concatenate(words)
        order = np.argsort(words, kind="stable")
        counts = np.bincount(words, minlength=len(numbers))
        steps = np.diff(places[order], prepend=0)
        columns = [pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(id_type)), pa.array([sizes], pa.list_(pa.int64())),
                   pa.array([list(numbers)], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.int32())),
                   pa.array([steps.astype("<i4").tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "n_words", "terms", "counts", "positions"])

    return docs.select(doc_id, text).mapInArrow(index, INDEX.format(id=docs.schema[doc_id].dataType.simpleString()))


def starts_of(n_words: np.ndarray) -> np.ndarray:
    """The position at which each document of a segment begins."""
    return np.cumsum(n_words + GAP) - n_words - GAP


class Segment:
    """One segment of the index, opened for search."""

    def __init__(self, batch: pa.RecordBatch):
        row = batch.to_pylist()[0]
        self.name, self.doc_ids, self.n_words = row["segment"], row["doc_ids"], np.array(row["n_words"], np.int64)
        self.starts = starts_of(self.n_words)
        self.positions = np.cumsum(np.frombuffer(row["positions"], "<i4"), dtype=np.int64)
        ends = np.cumsum(row["counts"], dtype=np.int64).tolist()
        self.lists = dict(zip(row["terms"], zip([0, *ends], ends)))

    def candidates(self, block: Block) -> Iterator[tuple[tuple[bytes, ...], list[str]]]:
        """The phrases of a block whose rarest term stands in the segment."""
        return chain.from_iterable(block[term] for term in block.keys() & self.lists.keys())

    def rarest_first(self, phrase: tuple[bytes, ...]) -> list[tuple[int, np.ndarray]]:
        """Offset and positions of each of the phrase's terms; nothing if one is missing."""
        found = [(self.lists.get(term), offset) for offset, term in enumerate(phrase)]
        if not all(place for place, _ in found):
            return []
        found.sort(key=lambda item: item[0][1] - item[0][0])
        return [(offset, self.positions[a:b]) for (a, b), offset in found]

    def exact(self, phrase: tuple[bytes, ...]) -> np.ndarray:
        """Positions at which the phrase begins."""
        begins = None
        for offset, places in self.rarest_first(phrase):
            if begins is None:
                begins = places - offset
            else:
                at = np.minimum(np.searchsorted(places, begins + offset), len(places) - 1)
                begins = begins[places[at] == begins + offset]
            if not len(begins):
                break
        return np.zeros(0, np.int64) if begins is None else begins

    def near(self, phrase: tuple[bytes, ...], distance: int) -> np.ndarray:
        """Positions of the rarest term with every other term at most ``distance`` words away, in any order."""
        around = None
        for _, places in self.rarest_first(phrase):
            if around is None:
                around = places
            else:
                at = np.searchsorted(places, around - distance)
                around = around[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= around + distance)]
        return np.zeros(0, np.int64) if around is None else around

    def documents(self, positions: np.ndarray) -> np.ndarray:
        """The number, within the segment, of the document that each position lies in."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def phrases_of(items: DataFrame, length: int = PHRASE_WORDS, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``terms, items``: every run of ``length`` terms in the items, with the ids that hold it.

    An item of fewer terms is one phrase. Ids are given as strings; an item without an id adds its phrases alone.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, phrases = [], []
            for key, item in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                terms = terms_of(item)
                runs = {tuple(terms[at:at + length]) for at in range(max(len(terms) - length, 0) + 1)} if terms else ()
                ids += [key] * len(runs)
                phrases += runs
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(phrases, pa.list_(pa.binary()))],
                                             ["item_id", "terms"])

    runs = items.select(F.col(item_id).cast("string"), text).mapInArrow(cut, "item_id string, terms array<binary>")
    return runs.groupBy("terms").agg(F.collect_set("item_id").alias("items"))


def by_rarest_term(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``terms, items, rarest``: the phrases whose terms all occur in the index, with the one that occurs least."""
    places = phrases.select("terms", "items", F.explode(F.array_distinct("terms")).alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("held")) \
        .select(F.col("held.terms").alias("term"), F.col("held.counts").alias("n"))
    counts = held.join(places.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    return places.join(counts, "term").groupBy("terms", "items") \
        .agg(F.min(F.struct("n", "term"))["term"].alias("rarest"), F.count("*").alias("found")) \
        .where(F.col("found") == F.size(F.array_distinct("terms"))).drop("found")


Block = dict[bytes, list[tuple[tuple[bytes, ...], list[str]]]]  # phrases and their items, by the rarest term


def in_blocks(phrases: DataFrame) -> Iterator[Block]:
    """The phrases in blocks of about ``BLOCK``, which is what every task gets at a time."""
    n_blocks = phrases.count() // BLOCK + 1
    for number in range(n_blocks):
        block = defaultdict(list)
        for row in phrases.where(F.pmod(F.xxhash64("terms"), F.lit(n_blocks)) == number).collect():
            block[bytes(row.rarest)].append((tuple(map(bytes, row.terms)), row["items"]))
        yield dict(block)


def searched(index: DataFrame, phrases: DataFrame, search: Callable[[Segment, Iterable], Iterable[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """What ``search`` yields for every segment and the phrases of each block that it may hold.

    Each block has a pass of its own, whose result is stored, so a task never holds more than one block.
    """
    results = []
    for block in in_blocks(stored(by_rarest_term(phrases, index), "phrases")):
        shared = index.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    segment = Segment(batch.slice(at, 1))
                    yield from search(segment, segment.candidates(shared.value))

        results.append(stored(index.mapInArrow(run, schema), "matches", python_rows=SEGMENTS_HELD))
        shared.destroy()
    return reduce(DataFrame.unionByName, results)


def find(index: DataFrame, phrases: DataFrame, near: int | None = None) -> DataFrame:
    """``doc_id, phrase, start``: where the phrases of ``phrases_of`` stand, ``start`` counting words from 0.

    With ``near``, a phrase's terms may stand in any order, each at most ``near`` words (below ``GAP``) from the
    rarest one, whose place is ``start`` then.
    """
    def search(segment: Segment, phrases: Iterable) -> Iterator[pa.RecordBatch]:
        for phrase, _ in phrases:
            places = segment.exact(phrase) if near is None else segment.near(phrase, near)
            if len(places):
                owners = segment.documents(places)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": [segment.doc_ids[i] for i in owners], "phrase": [b" ".join(phrase).decode()] * len(places),
                    "start": places - segment.starts[owners]})

    ids = index.schema["doc_ids"].dataType.elementType.simpleString()
    return searched(index, phrases, search, f"doc_id {ids}, phrase string, start long")


def covered(segment: Segment, phrases: Iterable) -> Iterator[pa.RecordBatch]:
    """The ``MATCHES`` of phrases in a segment, if there are any."""
    edges, holders = np.zeros(int(segment.starts[-1] + segment.n_words[-1]) + 2, np.int32), set()
    for phrase, items in phrases:
        places = segment.exact(phrase)
        if len(places):
            edges[places] += 1
            edges[places + len(phrase)] -= 1
            holders.update((document, item) for document in np.unique(segment.documents(places)).tolist() for item in items)
    borders = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    if len(borders):
        documents, items = zip(*holders) if holders else ((), ())
        numbers, names = pa.list_(pa.int32()), pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment.name]), pa.array([borders[::2]], numbers), pa.array([borders[1::2]], numbers),
             pa.array([documents], numbers), pa.array([items], names)], ["segment", "begins", "ends", "documents", "items"])


def overlap(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """How much of each document stands in ``items``, as runs of ``length`` words or whole shorter items.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of
    ``docs``. ``n_hit`` counts the words inside any match and ``n_items`` the distinct items with one;
    ``items_sha256`` is the digest of their ids, sorted as strings and joined by commas. A null text
    has no words and an item without an id counts in ``n_hit`` only. Repeated rows each give a row.
    """
    index = stored(build_index(docs), "index", python_rows=DOCUMENTS_HELD, group_rows=SEGMENTS_HELD)
    matches = searched(index, stored(phrases_of(items, length), "phrases"), covered, MATCHES)
    found = matches.groupBy("segment").agg(F.collect_list(F.struct("begins", "ends", "documents", "items")).alias("found"))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, blocks in zip(*(column.to_pylist() for column in batch.columns)):
                n_words, holders = np.array(sizes, np.int64), [set() for _ in sizes]
                starts = starts_of(n_words)
                edges = np.zeros(int(starts[-1] + n_words[-1]) + 1, np.int32)
                for block in blocks or ():
                    edges[block["begins"]] += 1
                    edges[block["ends"]] -= 1
                    for document, item in zip(block["documents"], block["items"]):
                        holders[document].add(item)
                hits = np.append(0, np.cumsum(np.cumsum(edges) > 0))
                n_hit = hits[starts + n_words] - hits[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, batch.column(0).type.value_type), pa.array(n_words), pa.array(n_hit.astype(np.int64)),
                     pa.array(map(len, holders), pa.int64()),
                     pa.array([hashlib.sha256(",".join(sorted(names)).encode()).hexdigest() for names in holders]),
                     pa.array(n_hit > 0)],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return index.select("segment", "doc_ids", "n_words").join(found, "segment", "left").select("doc_ids", "n_words", "found") \
        .mapInArrow(summarise, f"doc_id {ids}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_overlap(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """The documents in which no run of ``length`` words of ``items`` stands, with all their columns.

    Every row is judged by its own text, also if it shares its id with others or has none.
    """
    texts = docs.select(text_digest("text").alias("doc_id"), "text")
    bad = stored(overlap(texts, items, length).where("contaminated").select(F.col("doc_id").alias("bad_text")).distinct(), "overlap")
    return docs.join(bad, text_digest("text") == bad["bad_text"], "left_anti")


def documents_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    return overlap(read_texts(spark, folder, "documents"), read_texts(spark, folder, "benchmark"))
