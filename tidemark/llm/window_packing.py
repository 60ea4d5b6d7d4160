"""Packing documents into training windows in their order, with the cheapest cuts.

The documents of a task form one stream of tokens. Windows of at most ``WINDOW`` tokens are cut
from it so that padding plus cutting costs least over the whole stream: a cut between documents is
free, one between sentences costs little, one inside a sentence much. For every possible cut the
cheapest previous cut is the smallest value in a sliding range of positions, which a monotone queue
keeps at its head, so the time is linear in the number of possible cuts.

The stream is cut in blocks to bound memory: what lies after a block's last full window opens the
next block. A task reads its part of the table once, nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read_documents
from tidemark.llm.tokens import default_vocabulary, encode, load_encoding, sentence_marks

WINDOW = 2048
#: Cost of a cut, in tokens of padding.
SENTENCE_CUT = 1.0
INNER_CUT = 32.0
#: Possible cuts inside long sentences lie this far apart.
GRID = 64
BLOCK_TOKENS = 1 << 20

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
PIECES_DDL = ", ".join(f"{name} long" for name in PIECES.names)


def possible_cuts(stream: np.ndarray, doc_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray]):
    """Positions where the stream may be cut, from 0 to its end, and what each cut costs."""
    ends, begins = marks
    cost = np.full(len(stream) + 1, np.inf)
    cost[::GRID] = INNER_CUT
    cost[1:-1][ends[stream[:-1]] & begins[stream[1:]]] = SENTENCE_CUT
    cost[doc_ends] = 0.0
    cost[0] = cost[-1] = 0.0
    positions = np.flatnonzero(np.isfinite(cost))
    return positions, cost[positions]


def closing_cost(left: np.ndarray, window: int) -> np.ndarray:
    """Cost of the last tokens: one padded window, or cuts into powers of two, which need no padding."""
    powers = np.array([int(n).bit_count() for n in left])
    return np.minimum(window - left, np.maximum(powers - 1, 0) * INNER_CUT)


def cheapest_cuts(positions: np.ndarray, costs: np.ndarray, window: int, last: bool) -> list[int]:
    """Cut positions from 0 on; all of the stream if ``last``, else up to its last full window."""
    total = int(positions[-1])
    best, previous = [0.0], [0]
    queue = deque([(0.0, 0, 0)])  # spent + position, position, index: all rising
    for index, (position, cost) in enumerate(zip(positions[1:].tolist(), costs[1:].tolist(), strict=True), 1):
        while queue[0][1] < position - window:
            queue.popleft()
        value, _, came_from = queue[0]
        spent = value + window - position + cost
        best.append(spent)
        previous.append(came_from)
        value = spent + position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    tail = np.flatnonzero(positions >= total - window)
    left = total - positions[tail]
    rest = closing_cost(left, window) if last else np.zeros(len(tail))
    index = int(tail[np.argmin(np.array(best)[tail] + rest)])
    cuts = []
    end = int(positions[index])
    while index:
        cuts.append(int(positions[index]))
        index = previous[index]
    cuts = [0, *reversed(cuts)]
    if last and end < total:
        left = total - end
        if left.bit_count() > 1 and (left.bit_count() - 1) * INNER_CUT < window - left:
            for power in (1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1):
                end += power
                cuts.append(end)
        else:
            cuts.append(total)
    return cuts


class _Stream:
    """Documents waiting to be packed: their ids, and for each its doc_id, first position and size."""

    def __init__(self, window: int, vocabulary: str, first_sequence: int):
        self.window, self.marks, self.sequence = window, sentence_marks(vocabulary), first_sequence
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.size, len(ids)))
        self.parts.append(ids)
        self.size += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Cut the block into windows and return their pieces; keep what is left over."""
        stream = np.concatenate(self.parts)
        begins = np.array([begin for _, begin, _ in self.docs])
        ends = np.append(begins[1:], len(stream))
        cuts = np.array(cheapest_cuts(*possible_cuts(stream, ends, self.marks), self.window, last))
        edges = np.union1d(cuts, begins[begins < cuts[-1]].clip(min=0))
        starts, stops = edges[:-1], edges[1:]
        owner = np.searchsorted(begins, starts, "right") - 1
        sequence = np.searchsorted(cuts, starts, "right") - 1
        batch = pa.record_batch(
            [
                pa.array([self.docs[i][0] for i in owner], pa.int64()),
                starts - begins[owner],
                stops - starts,
                pa.array([zlib.crc32(stream[a:b]) for a, b in zip(starts, stops, strict=True)], pa.int64()),
                np.array([self.docs[i][2] for i in owner], np.int64),
                sequence + self.sequence,
                starts - cuts[sequence],
            ],
            schema=PIECES,
        )
        self.sequence += len(cuts) - 1
        cut = int(cuts[-1])
        kept = [doc for doc, end in zip(self.docs, ends, strict=True) if end > cut]
        self.docs = [(doc_id, begin - cut, size) for doc_id, begin, size in kept]
        self.parts, self.size = [stream[cut:].copy()], len(stream) - cut
        return batch


def pack_windows(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) of ``docs``, in the order of its partitions.

    Every document ends with a separator, so empty and NULL texts have one token. Each token lies
    in exactly one piece. Returns a row per piece: ``doc_id``, ``start`` in the document,
    ``length``, ``ids_crc32`` of its little-endian ids, ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. An empty table gives no pieces; repeated rows are packed as they come.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        stream = _Stream(window, vocabulary, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                stream.add(doc_id, encode(encoding, text.as_py()))
                if stream.size >= BLOCK_TOKENS:
                    yield stream.pack(last=False)
        if stream.size:
            yield stream.pack(last=True)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES_DDL)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training windows."""
    return pack_windows(read_documents(spark, folder))
