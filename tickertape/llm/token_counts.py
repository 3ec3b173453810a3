"""Token counts of a word-level byte-pair vocabulary, without making tokens.

A word starts as one symbol per byte. The adjacent pair with the lowest merge rank is merged
again and again until no pair has a rank. The pairs wait in a heap and the symbols form a linked
list, so a word of n bytes takes O(n log n). The count is the number of initial symbols less the
number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tickertape.llm.texts import read_texts, utf8

WORD_VOCABULARY = "word_bpe_49k.json"
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")  # white space to str.split(), but not to Unicode
# Words remembered per task; beyond it the memory starts afresh, which costs time only.
REMEMBERED_WORDS = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens by a vocabulary file of byte-pair merges whose last symbol carries a word-end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        numbers = model["vocab"]
        self.merges = {(numbers[a], numbers[b]): (rank, numbers[a + b])
                       for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        letters = byte_letters()
        self.inner = [numbers[c] for c in letters]
        self.last = [numbers[c + self.end] for c in letters]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def symbols(self, piece: bytes) -> int:
        """Tokens of one piece: its bytes less the merges done."""
        symbols = [self.inner[b] for b in piece]
        symbols[-1] = self.last[piece[-1]]
        n = count = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = self.merges
        heap = [(found[0], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j >= n or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merges[pair][1], -1
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get(new := (symbols[i], symbols[k])):
                    heapq.heappush(heap, (found[0], i, new))
            if (h := before[i]) >= 0 and (found := merges.get(new := (symbols[h], symbols[i]))):
                heapq.heappush(heap, (found[0], h, new))
        return count

    def word(self, word: str) -> int:
        """Tokens of a stretch without white space."""
        # Lower-casing letter by letter, a final sigma is an ordinary one.
        lowered = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return sum(self.symbols(piece.encode()) for piece in self.pieces.findall(lowered))

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count as one token each."""
        total = 0
        if self.special and "<" in text:
            parts = self.special.split(text)
            total, text = len(parts) - 1, " ".join(parts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in text.split() if SEPARATORS.isdisjoint(text) else WHITE_SPACE.split(text):
            found = known.get(word)
            if found is None:
                found = known[word] = self.word(word)
            total += found
        return total


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row; a null text is empty and has no tokens.

    ``vocabulary`` is the path of the vocabulary file, which every executor must be able to open.
    Repeated rows each give a row.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            texts = utf8(batch.column(1))
            counts = [counter.count(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    ids = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        count, f"doc_id {ids}, n_bytes long, n_tokens long, over_limit boolean")


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document; TOKENIZER_DIR names the folder of vocabulary files."""
    return token_counts(read_texts(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
