"""Exact deduplication as a stream over disk-backed keyed state.

The digest of each document lands in the shared folder with a locator: the row's place in the files. A Structured Streaming
query keeps one state entry per digest in RocksDB and never expires it: the digest, the smallest
document id seen with it, that row's locator, and how many rows had it. Rows whose digest was
seen more than once are hits; their full texts are then compared, because equal digests do not
prove equal texts. Should two different texts ever share a digest, their rows are grouped by the
full text instead.

Only the texts of hits are ever fetched, by their places, and copies are combined before texts are
shuffled. Joins on a digest carry no texts; Spark splits the share of a digest that most rows have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import SPACE, read_documents, stored, with_places, without
from tidemark.session import run_dir

#: Bits that mark which rows' texts are fetched for comparison.
SLOTS = 1 << 26
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _state_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB; the caller's settings stay as they are."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Without this every store reserves megabytes for its log, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "256")
    return session


def digest_state(spark: SparkSession, landed: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything landed so far and return its state, one row per digest.

    Started again with the same ``checkpoint``, it reads only what has landed since and goes on
    from the stored state. Returns ``digest``, ``first`` (``unknown``, ``id``, ``locator`` of the
    row that stays) and ``members``.
    """
    session = _state_session(spark)
    source = session.readStream.schema(session.read.parquet(landed).schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    seen = (
        source.parquet(landed)
        .groupBy("digest")
        .agg(F.min(F.struct("unknown", "id", "locator")).alias("first"), F.count("*").alias("members"))
    )
    query = (
        seen.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = session.read.format("statestore").load(checkpoint)
    first, members = (f"value.`{field.name}`" for field in state.schema["value"].dataType.fields)
    key = state.schema["key"].dataType.fields[0].name
    path = run_dir(spark, "digest-state")
    state.select(
        F.col(f"key.`{key}`").alias("digest"), F.col(first).alias("first"), F.col(members).alias("members")
    ).write.parquet(path)
    return spark.read.parquet(path)


def _likely_hits(placed: DataFrame, place: str, hits: DataFrame) -> DataFrame:
    """The rows of ``placed`` that may be among the ``hits``: all of those, and few others.

    Each place falls on one of ``SLOTS`` bits. The set bits take 8 MB whatever the number of hits,
    so every task can have them and drop the texts that nobody will ask for.
    """

    def slot(locator: str) -> Column:
        return F.pmod(F.xxhash64(locator), F.lit(SLOTS))

    bits = hits.select(slot("locator").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")
    )
    at = F.bitmap_bit_position(slot(place)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, at % 8).bitwiseAND(F.lit(1)) == 1
    joined = placed.join(F.broadcast(bits), F.bitmap_bucket_number(slot(place)) == bits["_bucket"])
    return joined.filter(is_set).select(placed.columns)


def _texts_of_hits(placed: DataFrame, place: str, hits: DataFrame) -> DataFrame:
    """The different texts behind each digest seen more than once, with the row that stays for each.

    ``hits`` are the rows with such a digest. Their texts are fetched by their places, which no two
    rows share, and copies are combined before the texts are shuffled.
    """
    return (
        _likely_hits(placed, place, hits)
        .select(F.col(place).alias("locator"), normalised(F.col("text")).alias("norm"))
        .join(hits, "locator")
        .groupBy("digest", "norm")
        .agg(F.min(F.struct("unknown", "id", "locator")).alias("first"), F.count("*").alias("members"))
    )


def mark_duplicates(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    digest=sha256,
    files_per_batch: int | None = None,
    as_read: bool = False,
) -> DataFrame:
    """Say for every row of ``docs`` which row of its group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``. Of equal texts the smallest ``doc_id`` stays, NULL ids
    last; of rows that repeat an id one of them. NULL texts equal empty ones. An empty
    table gives an empty result. Returns ``row`` (a struct of ``columns``, by default all, so
    their names can't clash), ``digest``, ``keep_id``, ``group_size``, ``kept``.
    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    return _marked(placed, place, docs.columns if columns is None else columns, digest, files_per_batch)


def _marked(
    placed: DataFrame, place: str, columns: Sequence[str], digest=sha256, files_per_batch: int | None = None
) -> DataFrame:
    spark = placed.sparkSession
    base = run_dir(spark, "exact-dedup")
    placed.select(
        F.struct(*columns).alias("row"),
        F.col("doc_id").alias("id"),
        F.col("doc_id").isNull().alias("unknown"),
        F.col(place).alias("locator"),
        digest(normalised(F.col("text"))).alias("digest"),
    ).write.parquet(f"{base}/landed")
    landed = spark.read.parquet(f"{base}/landed")
    state = digest_state(spark, f"{base}/landed", f"{base}/checkpoint", files_per_batch)

    repeated = state.filter("members > 1").select("digest")
    hits = stored(landed.join(repeated, "digest", "left_semi").drop("row"), "digest-hits")
    texts = _texts_of_hits(placed, place, hits)
    shared = stored(texts.groupBy("digest").count().filter("count > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        marked = landed.join(state, "digest")
    else:
        norm = placed.select(F.col(place).alias("locator"), normalised(F.col("text")).alias("norm"))
        by_text = texts.join(shared, "digest", "left_semi").select("digest", "norm", "first", "members")
        marked = landed.join(state.join(shared, "digest", "left_anti"), "digest").unionByName(
            landed.join(shared, "digest", "left_semi").join(norm, "locator").join(by_text, ["digest", "norm"]).drop("norm")
        )
    return marked.select(
        "row",
        "digest",
        F.col("first.id").alias("keep_id"),
        F.col("members").alias("group_size"),
        (F.col("locator") == F.col("first.locator")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, as_read: bool = False) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they were.

    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    return without(placed, place, _marked(placed, place, [place]).filter("NOT kept").select(f"row.{place}"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, over the whole table."""
    return mark_duplicates(read_documents(spark, folder), ["doc_id"], as_read=True).select(
        "row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
