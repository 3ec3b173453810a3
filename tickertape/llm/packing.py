"""Packing documents into rows of token ids of a fixed length, for training.

Each task tokenises the documents of its input partition, a stretch of some million tokens at a time.
A document longer than a row fills whole rows first; its remainder and all shorter documents are packed
best-fit decreasing: the longest first, each into the open row where it leaves the least room. A segment
tree over the rows' free room finds that row in logarithmic time. The rows of a stretch follow in the order
of their first documents, so documents stay within a stretch of their place in the given order.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts, utf8
from tickertape.session import run_folder, stored

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary's rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
# Tokens after which a task packs the documents it holds.
HELD_TOKENS = 8_000_000

ROWS = ("pack_id string, row int, doc_ids array<{id}>, starts array<long>, cu_seqlens array<int>, "
        "position_resets array<int>, input_ids binary")


def encoder(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. A run of white space too long for the split pattern, about a million characters, is halved."""
    try:
        return encoding.encode_to_numpy(text)
    except ValueError:
        start, end = max((run.span() for run in re.finditer(r"\s+", text)), key=lambda span: span[1] - span[0])
        if end - start < 2:
            raise
        middle = (start + end) // 2
        return np.concatenate([token_ids(encoding, text[:middle]), token_ids(encoding, text[middle:])])


class RoomTree:
    """Segment tree over room sizes 1..capacity; a leaf counts the open rows with that much room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.rows = [0] * (2 * self.size)

    def change(self, room: int, by: int) -> None:
        at = self.size + room
        while at:
            self.rows[at] += by
            at >>= 1

    def least_room(self, needed: int) -> int | None:
        """The smallest room of at least ``needed`` that an open row has."""
        at = self.size + needed
        if self.rows[at]:
            return needed
        while at > 1:  # up to the first subtree to the right that has a row, then down its left edge
            if not at & 1 and self.rows[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.rows[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1..capacity) by row; equal lengths keep their order."""
    tree, rows = RoomTree(capacity), []
    with_room: dict[int, list[int]] = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least_room(lengths[i])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = with_room[room].pop()
            tree.change(room, -1)
        rows[row].append(i)
        if left := room - lengths[i]:
            with_room.setdefault(left, []).append(row)
            tree.change(left, 1)
    return rows


class MatrixFiles:
    """Writes packed rows of one task to three flat files and names them when complete.

    ``<name>.ids`` is a matrix of little-endian 16-bit token ids with a line per row, and
    ``<name>.resets`` one of bits, set where positions restart from 0. ``<name>.segments`` holds the
    cumulative segment lengths of each row as 32-bit numbers, behind their count. A task that is run
    again writes files of a new name, and the returned rows name only files whose task succeeded.
    """

    def __init__(self, folder: str):
        self.name = uuid.uuid4().hex
        self.store, path = pyarrow.fs.FileSystem.from_uri(folder)
        self.store.create_dir(path, recursive=True)
        self.files = [self.store.open_output_stream(f"{path}/{self.name}.{kind}")
                      for kind in ("ids", "resets", "segments")]

    def write(self, ids: np.ndarray, segments: np.ndarray) -> None:
        resets = np.zeros(len(ids), bool)
        resets[segments[:-1]] = True
        for file, data in zip(self.files, (ids, np.packbits(resets), np.r_[len(segments), segments].astype("<i4"))):
            file.write(data.tobytes())

    def close(self) -> None:
        for file in self.files:
            file.close()


def packed(docs: DataFrame, ranks: str, folder: str, row_tokens: int = ROW_TOKENS, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Packs all ``docs`` and writes the matrices below ``folder``, a URI that all executors share.

    Returns a row for each matrix line: ``pack_id`` and ``row`` name the file and its line,
    ``doc_ids`` the documents of its segments and ``starts`` the token of the document at which each
    segment starts. ``cu_seqlens`` are the cumulative segment lengths from 0, ``position_resets`` the
    places in the line where positions restart from 0, and ``input_ids`` the line's ``row_tokens`` ids as
    little-endian 16-bit numbers, zero behind the last segment. Joining a document's segments by
    ``starts`` gives all of its tokens. ``sequence`` grows, with gaps, in the order of ``docs``: sorting by it
    gives the training order. A null or empty text has no tokens and so no segment; repeated rows are packed each.
    """
    ids_type = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, files, n_rows = encoder(ranks), None, 0

        def as_rows(rows: list[list[tuple]], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal files, n_rows
            files = files or MatrixFiles(folder)
            lines = []
            for segments in rows:
                lengths = [len(tokens) for *_, tokens in segments]
                ends = np.cumsum([0, *lengths])
                ids = np.zeros(row_tokens, "<u2")
                ids[:ends[-1]] = np.concatenate([tokens for *_, tokens in segments])
                files.write(ids, ends)
                lines.append((files.name, n_rows, [s[1] for s in segments], [s[2] for s in segments], ends, ends[:-1],
                              ids.tobytes()))
                n_rows += 1
            types = [pa.string(), pa.int32(), pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.binary()]
            names = ["pack_id", "row", "doc_ids", "starts", "cu_seqlens", "position_resets", "input_ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), types)], names)

        # Segments are the document's number, its id, the token at which they start, and their tokens.
        full, waiting, held, number, id_type = [], [], 0, 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for key, document in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                tokens = token_ids(encoding, document.decode("utf-8", "replace")).astype("<u2")
                whole = len(tokens) - len(tokens) % row_tokens
                full += [[(number, key, at, tokens[at:at + row_tokens])] for at in range(0, whole, row_tokens)]
                if whole < len(tokens):
                    waiting.append((number, key, whole, tokens[whole:]))
                number += 1
                held += len(tokens)
                if held >= HELD_TOKENS:
                    yield from in_order(full, waiting, id_type, as_rows)
                    full, waiting, held = [], [], 0
        if held:
            yield from in_order(full, waiting, id_type, as_rows)
        if files:
            files.close()

    def in_order(full: list[list[tuple]], waiting: list[tuple], id_type: pa.DataType, as_rows: Callable) -> Iterator[pa.RecordBatch]:
        fitted = best_fit_decreasing([len(tokens) for *_, tokens in waiting], row_tokens)
        rows = full + [[waiting[i] for i in row] for row in fitted]
        rows.sort(key=lambda row: min(segment[0] for segment in row))
        for at in range(0, len(rows), 1000):
            yield as_rows(rows[at:at + 1000], id_type)

    # Stored once: packing again would write the matrices again, under other names.
    return stored(docs.select(doc_id, text).mapInArrow(pack, ROWS.format(id=ids_type))
                  .withColumn("sequence", F.monotonically_increasing_id()), "packed-rows")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed; TOKENIZER_DIR names the folder of vocabulary files."""
    return packed(read_texts(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS),
                  as_uri(run_folder(spark, "packed")))


def as_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"
