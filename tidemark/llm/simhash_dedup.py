"""Near-duplicates by SimHash, searched with BK-trees.

A document's fingerprint has a bit set where more than half of its shingle hashes have it. Two
fingerprints link when they differ in few bits. Equal fingerprints are one node from the start,
however many documents share them.

If two fingerprints differ in at most ``r`` bits and are cut into ``r + 2`` parts, two parts at
least are equal. So every fingerprint goes to one shard for each pair of its parts, and any two
that link meet in some shard. A shard's BK-tree keeps fingerprints as children under their distance
to the parent; a search follows only the edges within the radius of its own distance. Shards travel
to the tasks by shuffle instead of broadcast, because they grow with the corpus. Each fingerprint
is searched as it is added, and only links that join two groups of its shard are kept, which is
fewer than one for each member, so no shard gives all its pairs. A shard with very many members is
cut again in the same way, by the half of the bits that its members need not share.

The links are then joined to components over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_reachable
from tidemark.llm.tables import read_documents, stored, with_places, without

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shards with more fingerprints are cut again.
SHARD_MEMBERS = 5_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, A-Z in lower case; texts without words have 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spaced, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.append(0, ends[:-size]).tolist()
    hashes = [
        xxhash.xxh64_intdigest(spaced[a:b], HASH_SEED)
        for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)
    ]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


class Tree:
    """A BK-tree of fingerprints under the number of bits in which they differ."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """Members that differ from ``value`` in at most ``radius`` bits."""
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            member, children = waiting.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            waiting += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        member, children = self.root
        while (distance := (member ^ value).bit_count()) in children:
            member, children = children[distance]
        children[distance] = (value, {})


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members of a shard which are connected, without links that close a ring."""
    tree, group, links = Tree(), {}, []

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    for value in members:
        group[value] = value
        for near in tree.within(value, radius):
            if top(near) != top(value):
                group[top(near)] = top(value)
                links.append((value, near))
        tree.add(value)
    return links


def _shards(value: Column, parts: int, radius: int) -> Column:
    """Cut a fingerprint into parts and number each choice of those that two linked ones may share."""
    edges = [64 * i // parts for i in range(parts + 1)]
    cut = [
        F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    shared = combinations(cut, parts - radius)
    return F.array(*[F.xxhash64(F.lit(n), *chosen) for n, chosen in enumerate(shared)])


def _link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Search the shards of a task, which arrive one after another."""
    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    for _, shard in groupby(rows, key=lambda row: row[0]):
        links = shard_links([value & (1 << 64) - 1 for _, value in shard], radius)
        if links:
            yield pa.record_batch(
                [np.array(side, np.uint64).view(np.int64) for side in zip(*links, strict=True)], names=["a", "b"]
            )


def link_fingerprints(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the different fingerprints ``value`` within ``radius`` bits."""
    members = F.count("*").over(Window.partitionBy("shard"))
    sharded = values.select(F.explode(_shards(F.col("value"), radius + 2, radius)).alias("shard"), "value")
    sized = sharded.withColumn("members", members).filter("members > 1")
    cut_again = (
        sized.filter(F.col("members") > SHARD_MEMBERS)
        .select("shard", "value", F.explode(_shards(F.col("value"), radius + 3, radius)).alias("part"))
        .select(F.xxhash64("shard", "part").alias("shard"), "value")
        .withColumn("members", members)
        .filter("members > 1")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _link_shards(batches, radius)

    small = sized.filter(F.col("members") <= SHARD_MEMBERS)
    return (
        small.select("shard", "value")
        .mapInArrow(search, "a long, b long")
        .unionByName(cut_again.select("shard", "value").mapInArrow(search, "a long, b long"))
    )


def near_duplicates(
    docs: DataFrame, columns: list[str], shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """Give every row of ``docs`` its fingerprint and the smallest ``doc_id`` of its component.

    ``docs`` needs ``doc_id`` and ``text``. NULL, empty and all-space texts share fingerprint zero.
    Of the rows of a component the one with the smallest ``doc_id`` is ``kept``, NULL ids last; of
    rows that repeat an id the first one read. Returns ``row`` (a struct of ``columns``, so their
    names can't clash), ``value`` (the fingerprint as a signed number), ``component_id``, ``kept``.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    place = F.struct(
        F.col("doc_id").isNull().alias("unknown"),
        F.col("doc_id").alias("id"),
        F.monotonically_increasing_id().alias("place"),
    )
    hashed_docs = stored(
        docs.select(F.struct(*columns).alias("row"), place.alias("at"), hashed("text").alias("value")), "simhash"
    )
    values = stored(hashed_docs.groupBy("value").agg(F.min("at").alias("first")), "fingerprints")
    links = link_fingerprints(values.select("value"), radius)
    roots = smallest_reachable(links)
    rooted = values.join(roots, values["value"] == roots["node"], "left").select(
        "value", F.coalesce("root", "value").alias("root"), "first"
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    components = rooted.join(firsts, "root").select("value", "component")
    return hashed_docs.join(components, "value").select(
        "row", "value", F.col("component.id").alias("component_id"), (F.col("at") == F.col("component")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, as_read: bool = False) -> DataFrame:
    """One row of each component of near-duplicates, with its columns as they were.

    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    return without(placed, place, near_duplicates(placed, [place]).filter("NOT kept").select(f"row.{place}"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_documents(spark, folder), ["doc_id"])
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
