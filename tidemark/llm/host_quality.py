"""Quality rules for documents and for the hosts they come from.

Each document is measured in one pass of built-in expressions and held against two rules: it is
too short, or most of its words stand in passages that repeat inside it. Failures are then added
up by host. A host with few documents says little about itself, so its failure rate is shrunk
towards that of all hosts with a beta prior whose two parameters are fitted to the hosts' rates by
their moments. When the shrunk rate is over ``HOST_LIMIT``, nearly all of what a host publishes is
junk, and all its documents go; clean documents of ordinary hosts always stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_documents, stored, with_places, without, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunk failure rate is over this.
HOST_LIMIT = 0.9

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


#: What windows are first compared by.
window_hash = F.xxhash64


def _windows(words: Column) -> Column:
    """One number per window of three words, sorted: the window's hash above, its position below.

    A position takes only the bits that the text's length needs, and leaves the others to the hash.
    """
    tagged = F.transform(
        words,
        lambda word, i: window_hash(word, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(-F.col("_span"))
        .bitwiseOR(i.cast("long")),
    )
    return F.sort_array(F.slice(tagged, 1, F.greatest(F.size(words) - 2, F.lit(0))))


def _same_hash(x: Column, y: Column) -> Column:
    return F.coalesce(x.bitwiseXOR(y).bitwiseAND(-F.col("_span")) == 0, F.lit(False))


def _clash(windows: Column, words: Column) -> Column:
    """Whether two different windows share a hash. Some such pair then lies side by side."""

    def differ(x: Column, y: Column) -> Column:
        one, other = (window.bitwiseAND(F.col("_span") - 1).cast("int") for window in (x, y))
        return ~(
            (F.get(words, one) == F.get(words, other))
            & (F.get(words, one + 1) == F.get(words, other + 1))
            & (F.get(words, one + 2) == F.get(words, other + 2))
        )

    beside = F.filter(windows, lambda x, i: _same_hash(x, F.get(windows, i + 1)) & differ(x, F.get(windows, i + 1)))
    return F.size(beside) > 0


def _repeated_by_words(words: Column) -> Column:
    """As :func:`_repeated_positions`, but by the words themselves; slower."""
    spelled = F.sort_array(
        F.slice(
            F.transform(
                words,
                lambda word, i: F.struct(
                    F.struct(word, F.get(words, i + 1), F.get(words, i + 2)).alias("words"), i.cast("long").alias("at")
                ),
            ),
            1,
            F.greatest(F.size(words) - 2, F.lit(0)),
        )
    )

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["words"] == y["words"], F.lit(False))

    repeated = F.filter(
        spelled, lambda x, i: same(x, F.get(spelled, i + 1)) | ((i > 0) & same(x, F.get(spelled, i - 1)))
    )
    return F.sort_array(F.transform(repeated, lambda x: x["at"]))


def _repeated_positions(windows: Column) -> Column:
    """Where the windows start that occur more than once: those with their hash beside them."""
    same = _same_hash
    repeated = F.filter(
        windows, lambda x, i: same(x, F.get(windows, i + 1)) | ((i > 0) & same(x, F.get(windows, i - 1)))
    )
    return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_span") - 1)))


def _covered(positions: Column) -> Column:
    """Words inside windows of three that start at these sorted positions, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
    return F.aggregate(
        positions,
        start,
        lambda seen, p: F.struct(
            (seen["words"] + F.least(F.lit(3).cast("long"), p - seen["last"])).alias("words"), p.alias("last")
        ),
        lambda seen: seen["words"],
    )


def measure(docs: DataFrame, host: str = "source", columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return the ``doc`` (a struct of ``columns``), the ``host`` and the ``MEASURES`` of each text.

    ``n_words`` words, ``word_chars`` characters in them, ``n_symbols`` of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` words in
    windows of three that the text has twice or more. Repeated rows are measured alike. NULL texts measure as empty ones: all zero.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct(*columns).alias("doc"), F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("_text")
    ).select("doc", "host", "_text", words_of(F.col("_text")).alias("_words"), lines.alias("_lines"))
    bits = F.length(F.bin(F.size("_words")))
    windows = split.select(
        "doc",
        "host",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "_words",
        F.call_function("shiftleft", F.lit(1).cast("long"), bits).alias("_span"),
    ).withColumn("_windows", _windows(F.col("_words")))
    return windows.withColumn(
        "n_repeat_words",
        F.when(_clash(F.col("_windows"), F.col("_words")), _covered(_repeated_by_words(F.col("_words")))).otherwise(
            _covered(_repeated_positions(F.col("_windows")))
        ),
    ).select(
        "doc", "host", *MEASURES
    )


def _failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def judge_hosts(measured: DataFrame) -> DataFrame:
    """One row per ``host``: its documents, its failures, its shrunk failure rate and the verdict.

    The prior is fitted to the spread of the hosts' rates beyond what their document counts explain
    by chance. Without such a spread (one host, or hosts all alike) every host gets the common rate.
    """
    hosts = (
        measured.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("base_failed").alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("noise")
    ).first()
    mean = moments["mean"] or 0.0
    by_chance = mean * (1 - mean) * (moments["noise"] or 0.0)
    spread = (moments["variance"] or 0.0) - by_chance
    if spread > 0:
        weight = max(mean * (1 - mean) / spread - 1, 0.0)
        shrunk = (F.col("failures") + weight * mean) / (F.col("documents") + weight)
    else:
        shrunk = F.lit(mean)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", F.col("failure_rate") > HOST_LIMIT)


def apply_rules(docs: DataFrame, host: str = "source", columns: Sequence[str] = ("*",)) -> DataFrame:
    """Judge every row of ``docs`` by its own text and by its host.

    ``docs`` needs ``text`` and the column ``host`` names. Rows with a NULL host are judged by
    their text alone; an empty table gives an empty result. Returns ``doc`` (a struct of
    ``columns``, so their names can't clash), ``host``, the ``MEASURES``, ``base_failed``,
    ``host_failed`` and ``kept``.
    """
    rated = stored(measure(docs, host, columns).withColumn("base_failed", _failed()), "host-quality")
    # Written before the join, so that Spark sees how few hosts fail and leaves the documents where they are.
    verdicts = stored(judge_hosts(rated).filter("host_failed").select("host", "host_failed"), "failed-hosts")
    return (
        rated.join(verdicts, "host", "left")
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def keep_good(docs: DataFrame, host: str = "source", as_read: bool = False) -> DataFrame:
    """The rows of ``docs`` that pass their own rules and come from a host that passes.

    See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    failed = apply_rules(placed, host, [place]).filter("NOT kept")
    return without(placed, place, failed.select(f"doc.{place}"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_rules(read_documents(spark, folder), columns=["doc_id"])
    return judged.select("doc.doc_id", *MEASURES, "base_failed", "kept", "host", "host_failed")
