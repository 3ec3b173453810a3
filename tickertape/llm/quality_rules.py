"""Quality rules as a short-circuit cascade.

A document is rejected as soon as one rule rejects it. What each rule costs and rejects is
measured on a sample, and the rules then run in the order of rejections per second among the
documents that earlier rules let pass. The order changes the run time only, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertape.llm.texts import WHITE_SPACE, read_texts, utf8

WINDOW = 8


class TextView:
    """One UTF-8 text. Each measure is computed once, when a rule first asks for it."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, WHITE_SPACE).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, b"#*$%&|<>"))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by runs of WINDOW words that occur twice or more in the text."""
        n_windows = self.n_words - WINDOW + 1
        if n_windows < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in self.words], np.int64)
        length = 1
        while length < WINDOW:  # runs of 2, 4 and 8 words get a number each: equal runs, equal numbers
            pairs = ids[:-length] * (int(ids.max()) + 1) + ids[length:]
            distinct, ids = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                return 0
            length *= 2
        repeated = np.bincount(ids)[ids] > 1
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[:n_windows] += repeated
        edges[WINDOW:] -= repeated
        return int(np.count_nonzero(np.cumsum(edges)))

    @cached_property
    def capitals(self) -> tuple[int, int]:
        """Latin letters A-Z, and A-Z with a-z."""
        upper = len(self.text) - len(self.text.translate(None, bytes(range(65, 91))))
        lower = len(self.text) - len(self.text.translate(None, bytes(range(97, 123))))
        return upper, upper + lower

    @cached_property
    def top_word(self) -> int:
        """Occurrences of the most frequent word."""
        return Counter(self.words).most_common(1)[0][1] if self.words else 0


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text fails the rule."""

    name: str
    rejects: Callable[[TextView], bool]


BASE_RULES = (
    Rule("short", lambda v: v.n_words < 20),
    Rule("repeated_runs", lambda v: 100 * v.n_repeat_words > 30 * v.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda v: 10 * v.n_symbols > v.n_words),
    Rule("word_length", lambda v: not 2 * v.n_words <= v.word_chars <= 15 * v.n_words),
    Rule("repeated_lines", lambda v: 2 * v.n_dup_lines > len(v.lines)),
    Rule("capitals", lambda v: 2 * v.capitals[0] > v.capitals[1]),
    Rule("one_word", lambda v: 10 * v.top_word > 3 * v.n_words),
)


def measured_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                   sample_rows: int = 1000) -> list[Rule]:
    """``rules``, the one with the most rejections per second first.

    At most ``sample_rows`` documents are fetched and measured, each rule on its own. Each next rule is
    the best for the documents that those before it pass.
    """
    sample = [(row[0] or "").encode() for row in docs.select(text).head(sample_rows)]
    if not sample:
        return list(rules)
    rejected, cost = np.zeros((len(sample), len(rules)), bool), np.zeros(len(rules))
    for i, rule in enumerate(rules):
        begun = time.perf_counter()
        rejected[:, i] = [rule.rejects(TextView(document)) for document in sample]
        cost[i] = time.perf_counter() - begun
    passing, left, order = np.ones(len(sample), bool), list(range(len(rules))), []
    while left:
        best = max(left, key=lambda i: rejected[passing, i].sum() / cost[i])
        order.append(rules[best])
        passing &= ~rejected[:, best]
        left.remove(best)
    return order


def passes(view: TextView, order: Sequence[Rule]) -> bool:
    return not any(rule.rejects(view) for rule in order)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that every rule lets pass, with all their columns.

    A null text counts as empty. Repeated rows are judged alike, each on its own.
    """
    order = measured_order(docs, rules, text)
    at = docs.columns.index(text)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(TextView(t), order) for t in utf8(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its base measures, whether a base rule rejects it, and whether it is kept.

    The other rules run only for documents that pass the base rules. Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``, one row per input
    row; a null text counts as empty, and a null id stays null.
    """
    order = [rule for rule in measured_order(docs, rules, text) if rule not in BASE_RULES]
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ids = docs.schema[doc_id].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, failed, kept = [], [], []
            for document in utf8(batch.column(1)):
                view = TextView(document)
                found.append([getattr(view, name) for name in measures])
                failed.append(not passes(view, BASE_RULES))
                kept.append(not failed[-1] and passes(view, order))
            columns = list(zip(*found)) or [[]] * len(measures)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed, pa.bool_()),
                 pa.array(kept, pa.bool_())], ["doc_id", *measures, "base_failed", "kept"])

    return docs.select(doc_id, text).mapInArrow(
        measure, f"doc_id {ids}, {', '.join(f'{m} long' for m in measures)}, base_failed boolean, kept boolean")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return judge(read_texts(spark, folder, "documents"))
