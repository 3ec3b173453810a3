"""Scoring texts with a probabilistic suffix tree.

A text is a sequence of words and an end. The tree predicts each word's symbol from the longest
context it holds of the symbols before. The most frequent words have a symbol of their own, other
words share one with those that end alike, and within a symbol a word's chance follows its count.

The tree keeps a context if its next symbols diverge from those of the next shorter one, however rare it is, so it grows
with the corpus. Its contexts of two and three symbols are a table, spread over the tasks by their last two symbols.
Each place of a text is sent to the task that has the contexts it can end in, and the scores of places are added up by text.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts, text_key, utf8
from tickertape.session import python_batches, stored

END = " "  # stands for the end of a text among the words; no word can hold it
END_SYMBOL = 0  # also stands before the first word
SYMBOLS = 256
OWN_SYMBOLS = 127  # words with a symbol of their own
DEPTH = 3  # longest context
BLOCK_PLACES = 1_000_000  # symbols that are dealt out at once
PRIOR = 20.0  # weight of the shorter context's prediction, in observations
COMMON_WORDS = 200_000  # most frequent words, sent to every task; all others are joined
PAIRS_AT_ONCE = 100  # pairs of last symbols whose contexts are judged at once; each has at most 65,536 places


@dataclass
class Alphabet:
    """Symbols 1 to 255: frequent words, then endings of two bytes, then one for the rest."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def symbol(self, word: bytes) -> int:
        return self.words.get(word) or self.endings.get(word[-2:], SYMBOLS - 1)


def places(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every symbol of texts that follow one another, the ``DEPTH`` symbols before it and itself in one number.

    ``sizes`` counts the symbols of each text, its end included. Ends stand before the first word.
    """
    inside = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes = symbols.astype(np.uint32)
    for back in range(1, DEPTH + 1):
        codes[back:] |= np.where(inside[back:] >= back, symbols[:-back], END_SYMBOL).astype(np.uint32) << np.uint32(8 * back)
    return codes


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their counts."""
    codes, place = np.unique(codes, return_inverse=True)
    return codes, np.bincount(place, counts, len(codes)).astype(np.int64)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` of the wanted keys, 0 for those that are missing; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level:
    """Counts of the contexts of one length with each next symbol (``pairs``), and in total."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        order = np.argsort(pairs)
        self.pairs, self.counts = pairs[order], counts[order]
        self.contexts, self.first, self.sizes = np.unique(self.pairs >> 8, return_index=True, return_counts=True)
        self.totals = np.add.reduceat(self.counts, self.first) if len(self.first) else self.counts

    def only(self, chosen: np.ndarray) -> Level:
        pairs = np.repeat(chosen, self.sizes)
        return Level(self.pairs[pairs], self.counts[pairs])


def diverging(levels: list[Level]) -> list[Level]:
    """Keeps the contexts of two and more symbols that diverge from the next shorter ones, and what they end in.

    The test compares the gain in log likelihood, which is the count times the Kullback-Leibler divergence, with the
    number of next symbols, that is, of added parameters.
    """
    levels, needed = list(levels), np.zeros(0, np.int64)
    for depth in range(len(levels) - 1, 1, -1):
        level, shorter, mask = levels[depth], levels[depth - 1], (1 << 8 * depth) - 1
        suffix = level.pairs & mask
        expected = looked_up(shorter.pairs, shorter.counts, suffix) / looked_up(shorter.contexts, shorter.totals, suffix >> 8)
        gain = level.counts * np.log(level.counts / np.repeat(level.totals, level.sizes) / expected)
        gain = np.add.reduceat(gain, level.first) if len(level.first) else gain
        levels[depth] = level.only((gain > level.sizes) | np.isin(level.contexts, needed))
        needed = np.unique(levels[depth].contexts & mask >> 8)
    return levels


def log_chances(levels: list[Level], codes: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """log10 of each place's chance.

    The prediction of a context is its counts smoothed with the prediction of the next shorter one, down to equal
    chances for all symbols; the longest context found gives the result.
    """
    codes = codes.astype(np.int64)
    chance, live = np.full(len(codes), 1 / SYMBOLS), np.arange(len(codes))
    for depth, level in enumerate(levels):
        pairs = codes[live] & (1 << 8 * (depth + 1)) - 1
        totals = looked_up(level.contexts, level.totals, pairs >> 8)
        found = totals > 0
        live, pairs, totals = live[found], pairs[found], totals[found]
        chance[live] = (looked_up(level.pairs, level.counts, pairs) + prior * chance[live]) / (totals + prior)
    return np.log10(chance)


class Chances:
    """:func:`log_chances` for many places: those of the deepest level are worked out once, as most places are among them."""

    def __init__(self, levels: list[Level]):
        self.levels, self.codes = levels, levels[-1].pairs.astype(np.uint32)
        self.values = log_chances(levels, self.codes)

    def of(self, codes: np.ndarray) -> np.ndarray:
        found = looked_up(self.codes, self.values, codes)
        others = np.flatnonzero(found == 0)  # no chance is 1, whose logarithm is 0
        found[others] = log_chances(self.levels, codes[others])
        return found


def word_counts(docs: DataFrame, trains: Column, text: str = "text") -> DataFrame:
    """``word, n``: all distinct words of ``docs``, with their count in the rows that ``trains`` chooses."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for document, training in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                words = [*document.lower().split(), END.encode()]
                if training:
                    counts.update(words)
                else:
                    counts.update(dict.fromkeys(words, 0))
                if len(counts) >= 1_000_000:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select(text, trains.alias("trains")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def learned_alphabet(words: DataFrame) -> Alphabet:
    """The alphabet for a table ``word, n``."""
    words = words.where((F.col("word") != END) & (F.col("n") > 0))
    own = words.orderBy(F.desc("n"), "word").limit(OWN_SYMBOLS).collect()
    ending = F.substring(F.encode("word", "UTF-8"), -2, 2)
    others = words.where(~F.col("word").isin([row.word for row in own])).groupBy(ending.alias("ending")) \
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(SYMBOLS - 2 - OWN_SYMBOLS).collect()
    return Alphabet({row.word.encode(): i for i, row in enumerate(own, 1)},
                    {bytes(row.ending): i for i, row in enumerate(others, OWN_SYMBOLS + 1)})


BLOCKS = "block long, ids array<{id}>, held_out array<boolean>, keys array<long>, symbols binary, sizes binary"


def spelled(docs: DataFrame, held_out: Column, alphabet: Alphabet, doc_id: str, text: str) -> DataFrame:
    """The texts as symbols, some million of them in a row."""
    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = lru_cache(100_000)(alphabet.symbol)
        for batch in batches:
            first, texts, keys, held = 0, [], [], 0
            for row, document in enumerate(utf8(batch.column(1)), 1):
                texts.append(bytes(map(symbol, document.lower().split())) + bytes([END_SYMBOL]))
                keys.append(text_key(document))
                held += len(texts[-1])
                if held >= BLOCK_PLACES or row == len(batch):
                    ids, chosen = (batch.column(i).slice(first, len(texts)) for i in (0, 2))
                    one = pa.array([0, len(texts)], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([uuid.uuid4().int >> 65]), pa.ListArray.from_arrays(one, ids), pa.ListArray.from_arrays(one, chosen),
                         pa.ListArray.from_arrays(one, pa.array(keys, pa.int64())), pa.array([b"".join(texts)]),
                         pa.array([np.array(list(map(len, texts)), np.int32).tobytes()])],
                        ["block", "ids", "held_out", "keys", "symbols", "sizes"])
                    first, texts, keys, held = row, [], [], 0

    columns = docs.select(doc_id, text, held_out.alias("held_out"))
    return stored(columns.mapInArrow(spell, BLOCKS.format(id=docs.schema[doc_id].dataType.simpleString())), "symbols")


def of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``block``, the places of all its symbols, the number of the text each belongs to, and which texts are held out."""
    for batch in batches:
        for row in range(len(batch)):
            block, held_out, symbols, sizes = (batch.column(name)[row].as_py() for name in ("block", "held_out", "symbols", "sizes"))
            sizes = np.frombuffer(sizes, np.int32)
            yield block, places(np.frombuffer(symbols, np.uint8), sizes), np.repeat(np.arange(len(sizes)), sizes), np.array(held_out, bool)


def dealt(codes: np.ndarray, numbers: np.ndarray, tasks: np.ndarray, block: int,
          packed: Callable[[np.ndarray], np.ndarray] = lambda numbers: numbers) -> pa.RecordBatch:
    """A row for each task, with the codes that fall to it and their numbers, ``packed``."""
    tasks = tasks.astype(np.min_scalar_type(tasks.max(initial=0)))  # short numbers are sorted much faster
    order = np.argsort(tasks, kind="stable")
    found, first = np.unique(tasks[order], return_index=True)
    cut = lambda values, form: [form(part).tobytes() for part in np.split(values[order], first[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([0] * len(found), pa.int32()), pa.array([block] * len(found), pa.int64()),
         pa.array(cut(codes, np.asarray), pa.binary()), pa.array(cut(numbers, packed), pa.binary())], ["task", "depth", "block", "codes", "numbers"])


DEALT = "task int, depth int, block long, codes binary, numbers binary"


def spread(pairs: np.ndarray, tasks: int) -> np.ndarray:
    """A task for each pair of symbols. All 65,536 pairs fall evenly to the tasks, whatever their number."""
    return (pairs.astype(np.int64) * 40503 & 0xFFFF) * tasks >> 16


def place_counts(blocks: DataFrame) -> DataFrame:
    """``pair, n, codes, counts``: all places of the texts to learn from, by the last two symbols before them."""
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, owner, held_out in of_blocks(batches):
            codes, counts = np.unique(codes[~held_out[owner]], return_counts=True)
            yield dealt(codes, counts, spread(codes >> 8 & 0xFFFF, tasks), block)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, waiting, held = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0
        for batch in batches:
            for more, numbers in zip(batch.column("codes").to_pylist(), batch.column("numbers").to_pylist()):
                waiting.append((np.frombuffer(more, np.uint32), np.frombuffer(numbers, np.int64)))
                held += len(waiting[-1][0])
                if held > max(1_000_000, len(codes)):
                    codes, counts = summed(*map(np.concatenate, zip((codes, counts), *waiting)))
                    waiting, held = [], 0
        codes, counts = summed(*map(np.concatenate, zip((codes, counts), *waiting)))
        pair = codes >> 8 & 0xFFFF
        order = np.argsort(pair, kind="stable")
        pairs, first = np.unique(pair[order], return_index=True)
        cut = lambda values: np.split(values[order], first[1:]) if len(pairs) else []
        sums = [int(part.sum()) for part in cut(counts)]
        for at in range(0, len(pairs), 500):
            chosen = slice(at, at + 500)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[chosen], pa.int32()), pa.array(sums[chosen], pa.int64()), pa.array([c.tobytes() for c in cut(codes)[chosen]], pa.binary()),
                 pa.array([c.tobytes() for c in cut(counts)[chosen]], pa.binary())], ["pair", "n", "codes", "counts"])

    return stored(blocks.mapInArrow(count, DEALT).repartitionById(tasks, "task")
                  .mapInArrow(merge, "pair int, n long, codes binary, counts binary"), "places")


def of_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint32).astype(np.int64),
            np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int64))


def short_levels(counts: DataFrame) -> list[Level]:
    """The levels of no symbol and of one symbol, which every task gets: at most 256 contexts."""
    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SYMBOLS ** 2, np.int64)
        for batch in batches:
            codes, numbers = of_counts(batch)
            totals += np.bincount(codes & 0xFFFF, numbers, len(totals)).astype(np.int64)
        codes = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(totals[codes])], ["code", "n"])

    with python_batches(counts.sparkSession, PAIRS_AT_ONCE):
        one = counts.mapInArrow(shorten, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, numbers = one["code"].to_numpy(), one["n"].to_numpy()
    return [Level(*summed(codes & 0xFF, numbers)), Level(codes, numbers)]


def learned_tree(counts: DataFrame, short: list[Level]) -> DataFrame:
    """``pair, depth, codes, counts``: the contexts of two and three symbols that the tree keeps, with their next symbols.

    Contexts that end in the same two symbols are judged together.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, numbers = of_counts(batch)
            levels = diverging([*short, Level(*summed(codes & 0xFFFFFF, numbers)), Level(codes, numbers)])
            for depth in (2, 3):
                pair = levels[depth].pairs >> 8 & 0xFFFF
                order = np.argsort(pair, kind="stable")
                pairs, first = np.unique(pair[order], return_index=True)
                cut = lambda values: [part.tobytes() for part in np.split(values[order], first[1:])] if len(pairs) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs, pa.int32()), pa.array([depth] * len(pairs), pa.int32()), pa.array(cut(levels[depth].pairs), pa.binary()),
                     pa.array(cut(levels[depth].counts), pa.binary())], ["pair", "depth", "codes", "counts"])

    return stored(counts.mapInArrow(judge, "pair int, depth int, codes binary, counts binary"), "suffix-tree", python_rows=PAIRS_AT_ONCE)


def tree_scores(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, held_out, text_key, score`` of every text: the log10 probability of its symbols.

    Places meet the contexts that end in the same two symbols. All places are laid end to end in the order of these pairs
    and cut into equal parts, one for each task. So a frequent pair goes to several tasks, and its contexts to each of them.
    """
    short = short_levels(counts)
    tree, tasks = learned_tree(counts, short), int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight = np.ones(SYMBOLS ** 2)
    for pair, n in counts.select("pair", "n").collect():
        weight[pair] += n
    ends = np.cumsum(weight) / weight.sum() * tasks
    starts = ends - weight / weight.sum() * tasks

    def deal_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, owner, _ in of_blocks(batches):
            pair, spread = codes >> 8 & 0xFFFF, np.arange(len(codes)) * 0.6180339887498949 % 1
            task = np.floor(starts[pair] + spread * (ends - starts)[pair]).clip(0, tasks - 1).astype(np.int32)
            # A task gets a text's places one after another, so their number for each text says which text they belong to.
            yield dealt(codes, owner, task, block, lambda texts: np.bincount(texts).astype(np.int32))

    def deal_tree(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pair").to_numpy()
            first, last = (np.floor(at[pairs]).clip(0, tasks - 1).astype(np.int64) for at in (starts, ends))
            row = np.repeat(np.arange(len(pairs)), last - first + 1)
            task = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            rows = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(task, pa.int32()), rows.column("depth"), pa.array([0] * len(row), pa.int64()),
                                              rows.column("codes"), rows.column("counts")], ["task", "depth", "block", "codes", "numbers"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, chances = {2: [], 3: []}, None
        for batch in batches:
            found = []
            for depth, block, codes, numbers in zip(*(batch.column(name).to_pylist() for name in ("depth", "block", "codes", "numbers"))):
                if depth:  # the task's part of the tree comes first
                    parts[depth].append((codes, numbers))
                    continue
                if chances is None:
                    joined = lambda depth, i: np.frombuffer(b"".join(part[i] for part in parts[depth]), np.int64)
                    chances = Chances([*short, *(Level(joined(depth, 0), joined(depth, 1)) for depth in (2, 3))])
                    parts.clear()
                sizes = np.frombuffer(numbers, np.int32)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                found.append((block, np.bincount(owner, chances.of(np.frombuffer(codes, np.uint32))).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["block", "sums"])

    def add(block: pa.Table, parts: pa.Table) -> pa.Table:
        ids, held_out, keys = (block[name].combine_chunks().flatten() for name in ("ids", "held_out", "keys"))
        total = np.zeros(len(ids))
        for sums in parts["sums"].to_pylist():
            total[:len(sums) // 8] += np.frombuffer(sums)
        return pa.Table.from_arrays([ids, held_out, keys, pa.array(total)], ["doc_id", "held_out", "text_key", "score"])

    sums = blocks.select("block", "symbols", "sizes", "held_out").mapInArrow(deal_places, DEALT) \
        .unionByName(tree.mapInArrow(deal_tree, DEALT)).repartitionById(tasks, "task") \
        .sortWithinPartitions(F.desc("depth")).mapInArrow(score, "block long, sums binary")
    ids = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("block", "ids", "held_out", "keys").groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        add, f"doc_id {ids}, held_out boolean, text_key long, score double")


def text_scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every text, learned from the rows that ``held_out`` does not choose.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words, A-Z lower-cased, and one end per text. ``base_score`` takes words as independent with
    add-half smoothing, ``score`` is the suffix tree's, with the same smoothing within a symbol. A null
    text is empty and has the end alone. Repeated rows each give a row.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    words = stored(word_counts(docs, ~held_out, text), "words")
    alphabet = learned_alphabet(words)
    blocks = spelled(docs, held_out, alphabet, doc_id, text)
    deep = tree_scores(blocks, place_counts(blocks))

    def with_symbol(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = [END_SYMBOL if w == END.encode() else alphabet.symbol(w) for w in utf8(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(symbols, pa.int32())], ["word", "n", "symbol"])

    table = stored(words.mapInArrow(with_symbol, "word string, n long, symbol int"), "symbols_of_words")
    totals = table.groupBy("symbol").agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).collect()
    train_tokens = sum(row.n for row in totals)
    all_mass = train_tokens + 0.5 * (sum(row.distinct for row in totals) + 1)
    mass = [0.5] * SYMBOLS  # of each symbol's words, with one unknown word
    for row in totals:
        mass[row.symbol] = row.n + 0.5 * (row.distinct + 1)

    common = table.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    n, symbol = common["n"].to_numpy(), common["symbol"].to_numpy()
    base = np.log10((n + 0.5) / all_mass)
    within = np.where(symbol <= OWN_SYMBOLS, 0, np.log10((n + 0.5) / np.array(mass)[symbol]))
    # The last row stands for words that are not in the table.
    known = docs.sparkSession.sparkContext.broadcast((
        {word: i for i, word in enumerate(common["word"].cast(pa.binary()).to_pylist())},
        np.append(n > 0, False), np.append(base, 0.0), np.append(within, 0.0)))
    # The end of a text, also where no text is learned from.
    end_n = next((row.n for row in totals if row.symbol == END_SYMBOL), 0)
    end = int(end_n > 0), float(np.log10((end_n + 0.5) / all_mass))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, is_known, base, within = known.value
        for batch in batches:
            rows = []
            for row, document in enumerate(utf8(batch.column(1))):
                words, key = document.lower().split(), text_key(document)
                at = np.fromiter(map(table.get, words, repeat(len(table))), np.int64, len(words))
                n_known, base_score = end[0] + int(is_known[at].sum()), end[1] + float(base[at].sum())
                member_score = float(within[at].sum())
                rare = Counter(words[i] for i in np.flatnonzero(at == len(table)).tolist())
                rows.extend((row, key, word, n, None, None, None, None) for word, n in rare.items())
                # A head's key holds a space, so it meets no word, and heads spread over the tasks.
                rows.append((row, key, b"%d " % key, 0, len(words) + 1, n_known, base_score, member_score))
            yield as_batch(batch, rows)

    def as_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, key, word, times, n_tokens, n_known, base_score, score = zip(*rows) if rows else [()] * 8
        row = pa.array(row, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(2).take(row), pa.array(key, pa.int64()),
             pa.array(word, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()), pa.array(n_tokens, pa.int64()),
             pa.array(n_known, pa.int64()), pa.array(base_score, pa.float64()), pa.array(score, pa.float64())],
            ["doc_id", "held_out", "text_key", "word", "times", "n_tokens", "n_known", "base_score", "score"])

    ids = docs.schema[doc_id].dataType.simpleString()
    parts = docs.select(doc_id, text, held_out.alias("held_out")).mapInArrow(
        score, f"doc_id {ids}, held_out boolean, text_key long, word string, times long, n_tokens long, n_known long, "
               "base_score double, score double")
    copies = F.count("n_tokens")  # one head for each repeated row
    per_copy = lambda head, rest: (F.sum(head) + F.coalesce(F.sum(rest), F.lit(0))) / copies
    symbol_mass = F.element_at(F.array(*map(F.lit, mass)), F.col("symbol") + 1)
    return parts.join(table, "word", "left").unionByName(deep, allowMissingColumns=True).groupBy("doc_id", "text_key", "held_out").agg(
        copies.cast("int").alias("copies"), F.max("n_tokens").alias("n_tokens"),
        per_copy("n_known", F.when(F.col("n") > 0, F.col("times"))).cast("long").alias("n_known"),
        per_copy("base_score", F.col("times") * F.log10((F.col("n") + 0.5) / F.lit(all_mass))).alias("base_score"),
        per_copy("score", F.col("times") * F.log10((F.col("n") + 0.5) / symbol_mass)).alias("score")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                "base_score", "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored; a fifth of them, chosen by the checksum of their id, is held out."""
    return text_scores(read_texts(spark, folder, "documents"), F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 1"))
