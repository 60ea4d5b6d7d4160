"""The two input tables the corpus jobs read, and the pieces of text handling they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir

#: Everything that is not ASCII white space belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``: one row per document."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``quality``, ``toxic`` for the documents that people have labelled."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``html``: one row per crawled page."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for NULL, empty and all-space texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new place in the shared folder and read it from there.

    What follows is then planned and run from the written rows: nothing before it runs twice, and
    a lost executor costs only the tasks it was running.
    """
    path = run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_places(docs: DataFrame, as_read: bool = False) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row's place in its files, and that column's name.

    A job can then decide about rows in tables without texts. The place is the same whenever the
    table is read, and no two rows share one, equal rows included. It holds the file as a 64-bit
    hash. Rows get a place by being written; say ``as_read`` of a table that is just as it was read
    from its Parquet files (nothing joined or exploded), and it isn't written again.
    """
    table = docs if as_read else stored(docs, "rows")
    name = "place"
    while name in docs.columns:
        name = f"_{name}"
    files = table.metadataColumn("_metadata")
    place = F.struct(F.xxhash64(files["file_path"]).alias("file"), files["row_index"].alias("row"))
    return table.select("*", place.alias(name)), name


def without(placed: DataFrame, place: str, dropped: DataFrame) -> DataFrame:
    """The rows of a table :func:`with_places` but those at the ``dropped`` places.

    These are written first. Spark then knows their size, and shuffles the texts only if they are many.
    """
    gone = stored(dropped.select(F.col(place).alias("_dropped")), "dropped-rows")
    return placed.join(gone, placed[place] == gone["_dropped"], "left_anti").drop(place)
