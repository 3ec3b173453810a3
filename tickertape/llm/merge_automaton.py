"""Byte-pair encoding and decoding with an automaton compiled from the vocabulary's merges.

The automaton reads tokens; its state is the token read last. At first every byte's token may follow every
other. Then each merge of ``left`` and ``right`` adds its gadget, in order:

* ``right`` can no longer follow ``left``;
* the merged token can be read wherever ``left`` could, and leads to where ``right`` led.

After the last gadget, the automaton accepts exactly the token sequences that merging produces, so a piece of
text has one path through it, and each beginning of the piece has one too. Encoding keeps the state that each
beginning leads to and looks up the moves on from there. Written out, the table would have a row and a column for
each token. It is filled where it is used: a missing entry is worked out from the gadgets and then kept.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertape.llm.texts import read_texts, utf8

WORD_VOCABULARY = "word_bpe_49k.json"
# Words remembered per task; beyond that the memory starts afresh, which costs time only.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64  # bytes
HELD_BYTES = 16_000_000  # of tokens, that a task returns at once
END = "\0"  # marks the end of a piece; the letters for bytes leave it free
START = -1  # the state before the first token


class MergeAutomaton:
    """Token sequences of pieces of text, under merges that are listed from first to last.

    ``labels`` gives each token's number by its text. A token whose text ends in ``end`` stands at the end of a
    piece only.
    """

    def __init__(self, labels: dict[str, int], merges: Iterable[tuple[str, str]], end: str):
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # when a merged token came up, and of what
        unused = set()
        for when, (left, right) in enumerate(merges):
            pair, merged = (labels[left], labels[right]), labels[left + right]
            if unused.isdisjoint(pair) and merged not in self.parts and self.follows(*pair):
                self.gadgets[pair] = when
                self.parts[merged] = when, *pair
            else:
                unused.add(merged)  # earlier merges leave nothing for this one
        self.table: dict[int, dict[int, bool]] = {token: {} for token in (START, *labels.values())}
        # Tokens by text, with one letter for the end mark. For every beginning of a token, the longest token in it.
        texts = {re.sub(f"{re.escape(end)}$", END, label): token for label, token in labels.items() if token not in unused}
        self.sizes = {token: len(text) for text, token in texts.items()}
        self.longest, self.shorter = {}, {}
        for text in sorted(texts):
            for size in range(1, len(text) + 1):
                if text[:size] not in self.longest:
                    self.longest[text[:size]] = texts.get(text[:size], self.longest.get(text[:size - 1]))
            self.shorter[texts[text]] = self.longest.get(text[:-1])
        self.beginnings = ahocorasick.Automaton()
        for text in texts:
            self.beginnings.add_word(text, 0)

    def follows(self, state: int, token: int) -> bool:
        """Whether the gadgets so far let ``token`` follow the token ``state``.

        Goes back through the gadgets from the last one. The younger of the two tokens has its arcs from one of
        its parts: a state from its right part just before the merge, a token from its left part just after.
        """
        before = 1 << 62
        while self.gadgets.get((state, token), before) >= before:
            of_state, of_token = self.parts.get(state), self.parts.get(token)
            if of_token and (not of_state or of_token[0] >= of_state[0]):
                before, token = of_token[0] + 1, of_token[1]
            elif of_state:
                before, state = of_state[0], of_state[2]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """The tokens of a piece, which is written in the vocabulary's letters for bytes.

        Tries the longest token first and steps back where no move leads on. As a beginning of the piece has one
        path, no place is gone on from twice.
        """
        piece += END
        path, at, state, size, closed = [], 0, START, len(piece), set()
        token = self.longest.get(piece[:self.beginnings.longest_prefix(piece)])
        while True:
            row = self.table[state]
            while token is not None:
                if (allowed := row.get(token)) is None:
                    allowed = row[token] = self.follows(state, token)
                if allowed and at + self.sizes[token] not in closed:
                    break
                token = self.shorter[token]
            if token is None:
                closed.add(at)
                last = path.pop()
                at, state, token = at - self.sizes[last], path[-1] if path else START, self.shorter[last]
                continue
            path.append(token)
            at, state = at + self.sizes[token], token
            if at == size:
                return path
            rest = piece[at:]
            token = self.longest.get(rest[:self.beginnings.longest_prefix(rest)])


class Vocabulary:
    """Encodes texts by a vocabulary file whose last symbols carry a word-end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        model = spec["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        rules = Tokenizer.from_str(json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}}))
        self.normal, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.plain = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self.pieces: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        """The tokens of a stretch without white space, as 32-bit numbers."""
        text, found = word.decode("utf-8", "replace"), []
        for part in self.specials.split(text) if self.specials and "<" in text else [text]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            # On printable ASCII the file's rules lower-case and split only.
            plain = part.isascii() and part.isprintable()
            for piece in self.plain.findall(part.lower()) if plain else [p for p, _ in self.split(self.normal(part))]:
                tokens = self.pieces.get(piece)
                if tokens is None:
                    tokens = array("i", self.automaton.encode(piece)).tobytes()
                    if len(piece) <= LONGEST_REMEMBERED:
                        self.pieces[piece] = tokens
                found.append(tokens)
        return b"".join(found)

    def encode(self, text: bytes) -> bytes:
        """The tokens of a text as 32-bit numbers. What its white space parts is encoded once and then looked up."""
        if max(len(self.words), len(self.pieces)) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()
        words, known = text.split(), self.words
        new = {word: self.word(word) for word in set(words).difference(known)}
        known.update(new)
        tokens = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        return tokens


@lru_cache(maxsize=1)
def token_labels(path: str) -> dict[int, str]:
    """The label of each token's arc, by a vocabulary file; special tokens stand for themselves."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return {token: label for label, token in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The compiled vocabulary of a file, kept by the process."""
    return Vocabulary(path)


def encoded(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row: the token numbers of its text, by the vocabulary file at ``path``.

    Every executor must be able to open the file. A null or empty text has no tokens; repeated rows each give a
    row. A special token that stands in a text counts as that token.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            rows, held, first = [], 0, 0
            for row, document in enumerate(utf8(batch.column(1)), 1):
                rows.append(known.encode(document))
                held += len(rows[-1])
                if held >= HELD_BYTES or row == len(batch):
                    ends = np.cumsum([0, *map(len, rows)]) // 4
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), ids], ["doc_id", "ids"])
                    rows, held, first = [], 0, row

    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``: the tokens' labels, parted by spaces.

    These vocabularies don't record white space or capitals, so the text keeps the marks of word ends instead.
    Null ``ids`` give an empty text.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = token_labels(path)
        for batch in batches:
            texts = [" ".join(map(labels.__getitem__, ids.as_py() or ())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    ids = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {ids}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to; TOKENIZER_DIR names the vocabularies' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    both = decoded(encoded(read_texts(spark, folder, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
