"""Token id matrices for training, packed best-fit-decreasing.

Documents longer than a row are split into full rows and a rest, nothing is lost. The pieces of a
block are then placed longest first, each in the row whose free space fits it most tightly. A
segment tree over the amounts of free space finds that row in logarithmic time. Every row comes
with the bounds of its segments and with position ids that start again at each segment, as
attention over packed rows needs them.

A task packs its part of the table block by block, so memory is bounded and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read_documents
from tidemark.llm.tokens import default_vocabulary, encode, load_encoding

ROW = 2048
BLOCK_TOKENS = 1 << 21
#: Fills rows behind their last segment.
PADDING = 0

ROWS = pa.schema(
    [
        ("row_id", pa.int64()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)
ROWS_DDL = (
    "row_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)


class FreeSpace:
    """Rows by their free space, with a segment tree to find the tightest that fits a piece."""

    def __init__(self, row: int):
        self.leaves = 1 << row.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(row + 1)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) for the least free space of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        space = node - self.leaves
        self._change(space, -1)
        return space, self.rows[space].pop()


def best_fit_decreasing(sizes: list[int], row: int) -> list[list[int]]:
    """Pieces (their indexes in ``sizes``, none above ``row``) for each row, in order of placement."""
    free, rows = FreeSpace(row), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = free.take(sizes[piece])
        space, at = found or (row, len(rows))
        if found is None:
            rows.append([])
        rows[at].append(piece)
        free.add(space - sizes[piece], at)
    return rows


def _matrix(docs: list[tuple[int | None, np.ndarray]], row: int, first: int) -> pa.RecordBatch:
    pieces = [(doc_id, start, ids[start : start + row]) for doc_id, ids in docs for start in range(0, len(ids), row)]
    packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], row)
    input_ids, positions, bounds = [], [], []
    for chosen in packed:
        parts = [pieces[i][2] for i in chosen]
        sizes = [len(part) for part in parts]
        padding = row - sum(sizes)
        input_ids.append(np.concatenate([*parts, np.full(padding, PADDING, "<u4")]).tobytes())
        positions.append(np.concatenate([np.arange(n, dtype="<u4") for n in (*sizes, padding)]).tobytes())
        bounds.append([0, *np.cumsum(sizes).tolist()])
    return pa.record_batch(
        [
            np.arange(first, first + len(packed)),
            pa.array(input_ids, pa.binary()),
            pa.array(positions, pa.binary()),
            pa.array(bounds, pa.list_(pa.int32())),
            pa.array([[pieces[i][0] for i in chosen] for chosen in packed], pa.list_(pa.int64())),
            pa.array([[pieces[i][1] for i in chosen] for chosen in packed], pa.list_(pa.int64())),
        ],
        schema=ROWS,
    )


def pack_matrices(docs: DataFrame, vocabulary: str | None = None, row: int = ROW) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) of ``docs`` into rows of ``row`` token ids.

    Every document ends with a separator, so empty and NULL texts have one token. Returns for each
    row ``row_id``, ``input_ids`` and ``position_ids`` (``row`` little-endian unsigned 32-bit
    numbers each), ``cu_seqlens`` (bounds of its segments, from 0) and, for each segment,
    ``doc_ids`` and ``doc_starts`` (tokens of the document before it). An empty table gives no rows.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        first, waiting, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(encoding, text.as_py())
                waiting.append((doc_id, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    packed = _matrix(waiting, row, first)
                    yield packed
                    first, waiting, size = first + packed.num_rows, [], 0
        if waiting:
            yield _matrix(waiting, row, first)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, ROWS_DDL)


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_matrices(read_documents(spark, folder))
