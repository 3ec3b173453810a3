"""How far the word use of sources lies apart, from term frequencies counted in a single pass over the texts.

Each task counts terms in memory, in a block that it spills whenever it is full: as runs sorted by term, cut into
pages, one run for each shard of the terms. Spark brings the pages of a shard together, ordered by their first
terms. A heap merges them, so a task holds one open page of each run, and adds up each term's frequencies.

Two sources differ by the sum, over all terms, of the distance between their shares. Most terms don't occur in most
sources. So the distance starts as if no term occurred in either source, which is one multiplication, and the
merged terms are streamed once to correct it for the sources in which they occur.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts, utf8
from tickertape.session import stored

# Terms are runs of letters: all bytes that are no letter of ASCII, and not beyond it, part them.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000  # shares are whole numbers of billionths
PRIOR = 5  # occurrences added to every term

BLOCK_POSTINGS = 1_000_000  # that a task counts before it spills
PAGE_TERMS = 2_000
HELD_CORRECTIONS = 4_000_000  # pairs of sources that a task corrects before it passes them on

PAGE = "shard int, lang string, first binary, terms array<binary>, n_docs array<long>, sizes array<int>, sources array<string>, counts array<long>"
FREQUENCIES = "lang string, term string, sources array<string>, counts array<long>"


class Block:
    """Postings of one task: for every language and source, how often each term occurs, and in how many documents."""

    def __init__(self):
        self.counts: dict[str, dict[str, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))
        self.n_docs: dict[str, Counter[bytes]] = defaultdict(Counter)

    def add(self, lang: str, source: str, text: bytes) -> None:
        terms = text.translate(TERM_BYTES).split()
        self.counts[lang][source].update(terms)
        self.n_docs[lang].update(set(terms))

    def size(self) -> int:
        return sum(len(counts) for sources in self.counts.values() for counts in sources.values())

    def runs(self, shards: int) -> Iterator[pa.RecordBatch]:
        """The block's pages, each of terms that follow one another in one shard."""
        for lang, sources in self.counts.items():
            postings = defaultdict(list)
            for source, counts in sources.items():
                for term, n in counts.items():
                    postings[term].append((source, n))
            by_shard = defaultdict(list)
            for term in sorted(postings):
                by_shard[crc32(term) % shards].append(term)
            pages = []
            for shard, terms in by_shard.items():
                for at in range(0, len(terms), PAGE_TERMS):
                    page = terms[at:at + PAGE_TERMS]
                    found = [postings[term] for term in page]
                    pages.append((shard, lang, page[0], page, [self.n_docs[lang][term] for term in page], list(map(len, found)),
                                  [source for each in found for source, _ in each], [n for each in found for _, n in each]))
            types = [pa.int32(), pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.string()), pa.list_(pa.int64())]
            names = ["shard", "lang", "first", "terms", "n_docs", "sizes", "sources", "counts"]
            for at in range(0, len(pages), 64):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pages[at:at + 64]), types)], names)


def merged(pages: Iterable[dict]) -> Iterator[tuple[bytes, int, dict[str, int]]]:
    """``term, documents, occurrences by source`` in the order of terms, from the pages of sorted runs.

    Pages come in the order of their first terms, so a page is opened only when the merge has reached it.
    """
    def postings(number: int, page: dict) -> Iterator[tuple]:
        at = 0
        for term, n_docs, size in zip(page["terms"], page["n_docs"], page["sizes"]):
            yield term, number, n_docs, page["sources"][at:at + size], page["counts"][at:at + size]
            at += size

    def in_order() -> Iterator[tuple]:
        heap: list[tuple] = []
        for number, page in enumerate(pages):
            while heap and heap[0][0] < page["first"]:
                yield from step(heap)
            cursor = postings(number, page)
            heapq.heappush(heap, (*next(cursor), cursor))
        while heap:
            yield from step(heap)

    def step(heap: list[tuple]) -> Iterator[tuple]:
        *posting, cursor = heap[0]
        yield posting
        if following := next(cursor, None):
            heapq.heapreplace(heap, (*following, cursor))
        else:
            heapq.heappop(heap)

    for term, same in groupby(in_order(), itemgetter(0)):
        total, by_source = 0, Counter()
        for _, _, n_docs, sources, counts in same:
            total += n_docs
            for source, n in zip(sources, counts):
                by_source[source] += n
        yield term, total, by_source


def term_frequencies(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, sources, counts``: the terms in at least ``min_docs`` documents of a language, and where they occur.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = Block(), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                block.add(lang, source, text)
                held += len(text)
                if held >= 4 * BLOCK_POSTINGS:  # text that can hold so many new terms; then it is worth looking
                    held = 0
                    if block.size() >= BLOCK_POSTINGS:
                        yield from block.runs(shards)
                        block = Block()
        yield from block.runs(shards)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for at in range(len(batch)) for page in batch.slice(at, 1).to_pylist())
        rows = []
        for (_, lang), run in groupby(pages, itemgetter("shard", "lang")):
            for term, n_docs, by_source in merged(run):
                if n_docs >= min_docs:
                    rows.append((lang, term.decode(), list(by_source), list(by_source.values())))
                if len(rows) >= 10_000:
                    yield as_batch(rows)
                    rows = []
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                          ["lang", "term", "sources", "counts"])

    runs = docs.select("lang", "source", "text").mapInArrow(count, PAGE)
    return runs.repartitionById(shards, "shard").sortWithinPartitions("shard", "lang", "first").mapInArrow(merge, FREQUENCIES)


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + PRIOR) / whole)``, digit by digit, as the product can exceed 64 bits."""
    whole = np.maximum(whole, 1)  # nothing is shared where there are no terms
    quotient, rest = np.divmod(counts + PRIOR, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + more
    return quotient + 1


class Groups:
    """The sources of every language, with the number of all their occurrences of terms and each term's share."""

    def __init__(self, rows: Iterable[tuple[str, str, int, int]]):
        """``rows`` holds ``lang, source, occurrences in the source, terms of the language``."""
        by_lang = defaultdict(list)
        for lang, source, n, terms in rows:
            by_lang[lang].append((source, n + PRIOR * terms))
        self.names = {lang: [source for source, _ in group] for lang, group in by_lang.items()}
        self.places = {lang: {source: at for at, source in enumerate(names)} for lang, names in self.names.items()}
        self.wholes = {lang: np.array([whole for _, whole in group]) for lang, group in by_lang.items()}
        self.absent = {lang: shares(np.zeros_like(whole), whole) for lang, whole in self.wholes.items()}


def corrections(frequencies: DataFrame, groups: Groups) -> DataFrame:
    """``lang, source, item, value``: what terms add to the distance of two sources beyond that of absent terms.

    Values of one pair come in several rows, to be summed.
    """
    held = frequencies.sparkSession.sparkContext.broadcast(groups)

    def correct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, rows = held.value, {}
        for batch in batches:
            for lang, sources, counts in zip(*(batch.column(name).to_pylist() for name in ("lang", "sources", "counts"))):
                at = np.array([groups.places[lang][source] for source in sources])
                absent = groups.absent[lang]
                present = absent.copy()
                present[at] = shares(np.array(counts), groups.wholes[lang][at])
                change = np.abs(present[at, None] - present) - np.abs(absent[at, None] - absent)
                twice = np.zeros(len(absent), bool)
                twice[at] = True
                for source, row in zip(at.tolist(), change):
                    both, alone = rows.setdefault((lang, source), (np.zeros_like(absent), np.zeros_like(absent)))
                    both += np.where(twice, row, 0)
                    alone += np.where(twice, 0, row)
            if sum(len(both) for both, _ in rows.values()) >= HELD_CORRECTIONS:
                yield from as_batches(groups, rows)
                rows = {}
        yield from as_batches(groups, rows)

    def as_batches(groups: Groups, rows: dict) -> Iterator[pa.RecordBatch]:
        # A term that only one source of a pair has is met once, and corrects both directions.
        for (lang, at), (both, alone) in rows.items():
            names = groups.names[lang]
            own = [names[at]] * len(names)
            for source, item, value in ((own, names, both + alone), (names, own, alone)):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": source, "item": item, "value": pa.array(value)})

    return frequencies.mapInArrow(correct, "lang string, source string, item string, value long")


def telling_terms(frequencies: DataFrame, groups: Groups, languages: Groups) -> DataFrame:
    """``lang, source, item, value``: the terms whose share is larger in a source than in its language, and by how much."""
    held = frequencies.sparkSession.sparkContext.broadcast((groups, languages))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, languages = held.value
        for batch in batches:
            counts = batch.column("counts")
            sizes = np.diff(counts.offsets.to_numpy())
            term = np.repeat(np.arange(len(batch)), sizes)
            flat = counts.flatten().to_numpy()
            langs = np.array(batch.column("lang").to_pylist(), object)
            sources = batch.column("sources").flatten()
            whole = np.array([groups.wholes[lang][groups.places[lang][source]] for lang, source in zip(langs[term], sources.to_pylist())], np.int64)
            totals = np.add.reduceat(flat, np.cumsum(sizes) - sizes) if len(flat) else flat
            overall = np.array([languages.wholes[lang][0] for lang in langs], np.int64)
            value = shares(flat, whole) - shares(totals, overall)[term]
            chosen = np.flatnonzero(value > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(term[chosen])), sources.take(pa.array(chosen)),
                 batch.column("term").take(pa.array(term[chosen])), pa.array(value[chosen], pa.int64())], ["lang", "source", "item", "value"])

    return frequencies.mapInArrow(compare, "lang string, source string, item string, value long")


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, lang: str = "lang", source: str = "source",
          text: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that tell a source from its language.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, ``item`` is another source of the language and
    ``value`` the sum of the distances between both sources' shares of each term, in billionths. In part ``term``, ``item`` is
    one of the ``top_terms`` terms that exceed their share in the language most, and ``value`` by how much. Ranks start
    from the greatest value, ties going to the lesser item bytewise.

    Shares are of the occurrences of terms in at least ``min_docs`` documents of the language, with ``PRIOR`` more for each.
    Nulls count as empty text. A source without terms is listed, one that is alone in its language has no pairs. Repeated
    rows count each. The list of sources goes to every task: the result holds every pair of them, so it is short.
    """
    filled = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
                           for name, alias in ((lang, "lang"), (source, "source"), (text, "text"))))
    frequencies = stored(term_frequencies(filled, min_docs), "term-frequencies")
    terms = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    occurrences = frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("posting")) \
        .groupBy("lang", F.col("posting.sources").alias("source")).agg(F.sum("posting.counts").alias("n"))
    sizes = stored(filled.select("lang", "source").distinct().join(occurrences, ["lang", "source"], "left").join(terms, "lang", "left")
                   .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms")), "sources")
    rows = sorted(map(tuple, sizes.collect()))
    groups = Groups(rows)
    totals = {lang: sum(row[2] for row in own) for lang, own in groupby(rows, itemgetter(0))}
    languages = Groups((lang, "", totals[lang], terms) for lang, terms in {(row[0], row[3]) for row in rows})

    # As if no term occurred: one distance for all terms. Whole sources are rows here, so each pair is made once.
    absent = docs.sparkSession.createDataFrame(
        [(lang, source, n_terms, int(groups.absent[lang][groups.places[lang][source]])) for lang, source, _, n_terms in rows],
        "lang string, source string, terms long, share long")
    other = absent.select("lang", F.col("source").alias("item"), F.col("share").alias("other_share"))
    start = absent.join(other, "lang").select("lang", "source", "item", (F.col("terms") * F.abs(F.col("share") - F.col("other_share"))).alias("value"))
    pairs = start.unionByName(corrections(frequencies, groups)).where("source != item") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
    telling = ranked(telling_terms(frequencies, groups, languages), "term").where(F.col("rank") <= top_terms)
    return ranked(pairs, "pair").unionByName(telling).select("lang", "source", "part", "item", "value", "rank")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents' sources."""
    return audit(read_texts(spark, folder, "documents"))
