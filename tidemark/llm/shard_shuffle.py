"""Shuffling a corpus into equal shards in two passes, with no task holding more than one bucket.

The first pass scatters all records over buckets by a seeded hash of each record's place in the
input, so buckets are even whatever the records hold: copies, hot sources and NULL ids spread like
anything else. There are as many buckets as it takes for one to fit in memory. The second pass
applies a Fisher-Yates shuffle (Spark's ``shuffle``) to each bucket and writes it. Buckets follow
one another in the final order, which is cut into shards whose row counts differ by one at most.

The order depends on the seed and on the input's files, not on the run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_documents
from tidemark.session import run_dir

SHARDS = 8
#: Uncompressed text that one task shuffles in memory.
BUCKET_BYTES = 16 << 20
SEED = 20_240


def scatter(docs: DataFrame, buckets: int, seed: int = SEED) -> DataFrame:
    """First pass: every record, with its ``place`` in the input, in the ``bucket`` its place hashes to."""
    return docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row")).select(
        F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct("place", "row").alias("record"),
    )


def shuffle_buckets(scattered: DataFrame, buckets: int, seed: int = SEED) -> DataFrame:
    """Second pass: ``bucket``, ``position`` and ``row``, each bucket in Fisher-Yates order.

    Each bucket is a partition of its own, and its records are put in input order first, so a task
    that runs again after an executor was lost shuffles them the same way.
    """
    return (
        scattered.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record"))
        .select("bucket", "position", "record.row")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> DataFrame:
    """Write all rows of ``docs`` to ``path``, shuffled, in a folder per shard, and return them.

    ``docs`` needs ``text``, whose length sizes the buckets. Returns ``row`` (a struct of the
    row's columns, so their names can't clash), ``shard`` from 0 and ``slot``, the row's place in
    its shard from 0. Repeated rows all stay. An empty table writes no shard and returns no rows.
    Raise ``bucket_bytes`` with the memory of the executors: each bucket is one task.
    """
    spark = docs.sparkSession
    total = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).first()
    rows, buckets = total["n"], max(1, math.ceil((total["size"] or 0) / bucket_bytes))
    scattered = scatter(docs, buckets, seed)
    # Two numbers for each bucket, a millionth of the text: small enough to broadcast.
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start")
    )
    placed = (
        shuffle_buckets(scattered, buckets, seed)
        .join(F.broadcast(starts), "bucket")
        .withColumn("at", F.col("start") + F.col("position"))
        .withColumn("shard", F.expr(f"int(at * {shards} div {max(rows, 1)})"))
        .withColumn("slot", F.expr(f"at - (shard * {rows}L + {shards - 1}) div {shards}"))
    )
    schema = placed.select("row", "slot", "shard").schema
    placed.select("row", "slot", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document went, with its size and checksum as its shard holds them."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    written = write_shards(docs, run_dir(spark, "shards"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
