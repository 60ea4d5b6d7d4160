"""From raw documents to packed training windows, stage by stage.

Each stage works on everything the stage before it kept. Its result is written to the shared
folder and read again, so a stage never repeats the work of earlier ones. A stage gets its table as
it was read from files and decides about rows by their places there, without copying their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact_dedup import drop_duplicates
from tidemark.llm.host_quality import keep_good
from tidemark.llm.mixing import mix_documents
from tidemark.llm.simhash_dedup import drop_near_duplicates
from tidemark.llm.tables import read_documents, stored
from tidemark.llm.window_packing import pack_windows


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return keep_good(docs, as_read=True)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs, as_read=True)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint."""
    return drop_near_duplicates(docs, as_read=True)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares; documents may be taken more than once."""
    return mix_documents(docs, as_read=True)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Say where each piece of each document lies in the training windows."""
    return pack_windows(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("source mix", mix),
    ("window packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents and return the pieces of the packed windows."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
