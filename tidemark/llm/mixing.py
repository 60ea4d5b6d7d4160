"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order. A document's virtual finish
time is the number of words its source has sent up to its end, divided by the source's target; a
source whose target is above its size sends its documents again. Sorted by finish time, the queues
interleave in proportion to their targets at every point, and the mix is what comes before the
total budget is spent.

Running totals are taken in two steps (blocks of the random order first, rows inside a block
after), so a source that holds a large share of all documents is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_documents, stored, with_places, words_of

#: Sources in the order of their names take these weights in turn.
WEIGHTS = (1, 2, 3)
#: How often one document may be in the mix.
MAX_COPIES = 3
SEED = 20_240
#: Rows that one task puts in order.
BLOCK_ROWS = 10_000

_SOURCE = ["unnamed", "name"]


def source_targets(sources: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add to each source (``unnamed``, ``name``, ``source_size``) the ``target`` of words it sends.

    The budget is the size of all sources. It is shared by weight; no target exceeds ``MAX_COPIES``
    times its source's size, and what is above is shared among the others by weight. That comes to
    one level of words per unit of weight for all sources below their limit: the highest level that
    results when the sources that reach their limit first are taken out one after another.
    """
    by_name = Window.orderBy(*_SOURCE)
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn) if weight is None else weight
    ).withColumn("limit", F.col("source_size") * MAX_COPIES)
    before = Window.orderBy(F.col("limit") / F.col("weight"), *_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        weighted.withColumn("level", left / weights)
        .withColumn("level", F.max("level").over(everything))
        .select(
            *_SOURCE, "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
        )
    )


def virtual_times(docs: DataFrame, columns: list[str], seed: int = SEED) -> DataFrame:
    """Each document's ``row`` (a struct of ``columns``), ``size``, ``source_size``, ``target``
    and ``sent``, the words its source has sent when the document has left for the first time."""
    count = docs.count()
    bits = max(1, math.ceil(math.log2(max(count, 1) / BLOCK_ROWS + 1)))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct(*columns).alias("row"),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        order.alias("order"),
        F.shiftright(order, 64 - bits).alias("block"),
    )
    totals = stored(sized.groupBy(*_SOURCE, "block").agg(F.sum("size").alias("block_size")), "mix-totals")
    earlier = Window.partitionBy(*_SOURCE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.withColumn("earlier", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).join(
        source_targets(totals.groupBy(*_SOURCE).agg(F.sum("block_size").alias("source_size"))), _SOURCE
    )
    inside = Window.partitionBy(*_SOURCE, "block").orderBy("order")
    return (
        sized.withColumn("inside", F.sum("size").over(inside))
        .join(blocks, [*_SOURCE, "block"])
        .select("row", "size", "source_size", "target", (F.col("earlier") + F.col("inside")).alias("sent"))
    )


def _finish_times() -> Column:
    """When each copy of a document has left, in units of the whole mix; none from empty sources."""
    copies = [(F.col("sent") + n * F.col("source_size")) / F.col("target") for n in range(MAX_COPIES)]
    return F.when(F.col("target") > 0, F.array(*copies)).otherwise(F.array().cast("array<double>"))


def budget_time(queued: DataFrame) -> float:
    """The finish time at which the copies that have left, in order of time, fill the budget."""
    # Documents without words take nothing from the budget.
    queued = queued.filter("size > 0")
    copies = queued.select("size", F.explode("finish").alias("finish"))
    total = queued.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    budget, steps = total["size"] or 0, max(1, (total["n"] or 0) // BLOCK_ROWS) * 4
    step = F.floor(F.col("finish") * steps)
    filled = (
        copies.groupBy(step.alias("step"))
        .agg(F.sum("size").alias("size"))
        .withColumn("filled", F.sum("size").over(Window.orderBy("step")))
        .filter(F.col("filled") <= budget)
        .agg(F.max("step").alias("step"), F.max("filled").alias("filled"))
        .first()
    )
    last, before = (-1, 0) if filled["step"] is None else filled
    following = copies.filter(step > last).agg(F.min(step)).first()[0]
    if following is None:
        return math.inf
    cut = (
        copies.filter(step == following)
        .withColumn("filled", F.sum("size").over(Window.orderBy("finish")) + before)
        .filter(F.col("filled") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return cut if cut is not None else following / steps


def _queue(docs: DataFrame, columns: list[str], seed: int) -> DataFrame:
    return virtual_times(docs, columns, seed).withColumn("finish", _finish_times())


def _taken(queued: DataFrame, until: float) -> DataFrame:
    return queued.withColumn("copies", F.filter("finish", lambda time: time <= until)).drop("finish", "sent")


def fair_mix(docs: DataFrame, columns: list[str], seed: int = SEED) -> DataFrame:
    """Queue ``docs`` and say which ``copies`` (finish times) of each row are in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; NULL is a source of its own, NULL texts have
    no words. Rows that repeat in full are sent together. An empty table gives an empty mix. Returns
    ``row`` (a struct of ``columns``, so their names can't clash), ``size``, ``source_size``,
    ``target``, ``copies``.
    """
    queued = stored(_queue(docs, columns, seed), "mix-queue")
    return _taken(queued, budget_time(queued))


def mix_documents(docs: DataFrame, seed: int = SEED, as_read: bool = False) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as they are taken, in mixed order.

    What is taken is settled without texts; only then are the texts moved.
    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    taken = fair_mix(placed, [place], seed).select(
        F.col(f"row.{place}").alias("_taken"), F.explode("copies").alias("_finish")
    )
    taken = stored(taken, "taken-rows")
    mixed = placed.join(taken, placed[place] == taken["_taken"])
    return mixed.orderBy("_finish").select(*[placed[column] for column in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mixed = fair_mix(read_documents(spark, folder), ["doc_id"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken")
    )
