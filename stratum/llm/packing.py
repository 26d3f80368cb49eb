"""Pack tokenised documents into training sequences of a fixed window.

Documents longer than the window are first cut into full windows.  What is
left of each document is placed best-fit decreasing: the longest first, each
into the open window that it fills most tightly, found with a segment tree
over the remaining capacities.  Windows that stay emptier than ``MAX_PADDING``
are poured together and cut again into full windows, and the last bit into
sequences whose lengths are powers of two, which need no padding.

Tasks pack the documents of their own partition, ``BATCH_WINDOWS`` windows at a
time.  There is no shuffle, memory is bounded whatever the partition holds, and
a lost task is simply packed again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.vocabularies import Vocabulary, encoder, load_vocabulary
from stratum.sources.tables import read_table

WINDOW = 4096
#: Windows' worth of tokens that a task holds and packs together.
BATCH_WINDOWS = 1024
#: Share of a window that may stay padding.
MAX_PADDING = 0.01
#: Id that ends each document.
END_ID = 2

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity; ``tightest`` takes logarithmic time."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = [0] * (2 * self.leaves)  # windows below each node of the tree
        self.at: dict[int, list[int]] = defaultdict(list)

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.used[node] += change
            node //= 2

    def add(self, sequence: int, capacity: int) -> None:
        self.at[capacity].append(sequence)
        self._count(capacity, 1)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least ``size``."""
        node = self.leaves + size
        while not self.used[node]:
            while node % 2:  # a right child: nothing larger below its parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.at[capacity].pop(), capacity


def plan_sequences(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document's index, start, length) that hold every token once."""
    full, sequences, opened = [], [], OpenWindows(window)
    for doc, length in enumerate(lengths):
        full += [[(doc, start, window)] for start in range(0, length - window + 1, window)]
    for doc in sorted(range(len(lengths)), key=lambda d: -(lengths[d] % window)):
        size = lengths[doc] % window
        if size == 0:
            break
        sequence, capacity = opened.tightest(size) or (len(sequences), window)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append((doc, lengths[doc] - size, size))
        if capacity > size:
            opened.add(sequence, capacity - size)
    loose = []
    for pieces in sequences:
        filled = sum(length for _, _, length in pieces)
        if filled >= window * (1 - MAX_PADDING) or filled & (filled - 1) == 0:
            full.append(pieces)
        else:
            loose += pieces
    return full + _pour(loose, window)


def _pour(pieces: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Cut pieces one after another into full windows, then into powers of two."""
    left, out, room = sum(length for _, _, length in pieces), [], 0
    for doc, start, length in pieces:
        while length:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                out.append([])
            part = min(length, room)
            out[-1].append((doc, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
    return out


def pack(docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of sequences of at most ``window`` tokens, one row per piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is the end id alone; a null or repeated id is carried along, each
    row being a document of its own.  ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit numbers, ``sequence_id`` and ``offset`` its
    place.  An empty table gives no pieces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(vocabulary), end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append((doc_id, tokens.ids(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= BATCH_WINDOWS * window:
                    sequences = plan_sequences([len(ids) // 4 for _, ids in held], window)
                    yield from _rows(held, sequences, first)
                    first, held, size = first + len(sequences), [], 0
        if held:
            yield from _rows(held, plan_sequences([len(ids) // 4 for _, ids in held], window), first)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed, PIECES)


def _rows(docs, sequences, first: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(sequences), 256):
        rows = []
        for sequence_id, pieces in enumerate(sequences[at : at + 256], first + at):
            offset = 0
            for doc, start, length in pieces:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, length, len(ids) // 4, sequence_id, offset, ids[4 * start : 4 * (start + length)]))
                offset += length
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column, pa.int64()) for column in columns[:-1]), pa.array(columns[-1], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each token of every document went, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, table_dir, "documents"), load_vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
