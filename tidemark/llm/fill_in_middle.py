"""Fill-in-middle training texts: a text's middle moves to its end, and the model learns to fill it in.

The two cuts fall between tokens (a run of letters, or any other character), so no word is torn.
They are found with a wavelet matrix over the classes of a batch's characters. Its rank queries say
how many characters of a class lie before a position; those that begin a token add up to the number
of tokens before it, and bisection on these counts finds the position of any cut. All texts of a
batch share one matrix, and all their cuts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many are rearranged, and of those so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
#: Characters that share one matrix, unless a single text has more.
BLOCK_CHARS = 1 << 20

#: A letter after a letter of the same text; a letter that begins a run; any other character.
CONTINUES, BEGINS, OTHER = 0, 1, 2


class WaveletMatrix:
    """Counts of each symbol before any position, in two bits per character and level."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each position."""
        # The first row follows the start of the text, the others the positions.
        at = np.concatenate([[0], positions]).astype(np.int64)
        for depth, (words, before, zeros) in enumerate(self.levels):
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = zeros + ones if symbol >> (len(self.levels) - 1 - depth) & 1 else at - ones
        return at[1:] - at[0]


def _classes(texts: list[str]) -> np.ndarray:
    """The class of every character of the texts, one after another."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    follows = np.concatenate([[False], letter[:-1]]) if len(codes) else letter
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    follows[starts[starts < len(codes)]] = False
    return np.where(letter, np.where(follows, CONTINUES, BEGINS), OTHER).astype(np.uint8)


def cut(texts: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each text, and where its prefix and its middle end, in characters.

    ``draws`` has two numbers for each text. Modulo the number of places to cut, the smaller is how
    many tokens come before the first cut and the larger how many before the second.
    """
    matrix = WaveletMatrix(_classes(texts), 2)

    def tokens_before(positions: np.ndarray) -> np.ndarray:
        return matrix.rank(BEGINS, positions) + matrix.rank(OTHER, positions)

    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    starts = ends - [len(text) for text in texts]
    first = tokens_before(starts)
    tokens = tokens_before(ends) - first
    wanted = np.sort(draws % (tokens + 1)[:, None], axis=1)
    # The end of the k-th token is the last position with no more than k tokens before it.
    low = np.repeat(starts, 2)
    high, most = np.repeat(ends, 2), (wanted + first[:, None]).ravel()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = tokens_before(middle) <= most
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return tokens, low.reshape(-1, 2) - starts[:, None]


def _blocks(lengths: list[int]) -> Iterator[slice]:
    """Neighbouring texts that share a matrix."""
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and total + length > BLOCK_CHARS:
            yield slice(start, i)
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield slice(start, len(lengths))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)], axis=1)
    values, found = texts.to_pylist(), []
    for block in _blocks([len(text) for text in values]):
        tokens, places = cut(values[block], draws[block])
        found.append(np.column_stack([tokens, places]))
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["n", "first", "second"])


@dataclass(frozen=True)
class _Draws:
    """Four numbers drawn from the seed and the document's id."""

    seed: int

    def __getitem__(self, i: int) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add to ``docs`` the struct ``fim``: ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``docs`` needs ``doc_id`` and ``text``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``: the text as it is, without cuts. Plain are a tenth of the texts, empty and
    NULL ones, and those that contain one of the markers, which could not be told from the
    job's own. Id and seed decide, so repeated rows come out alike; NULL ids count as empty. An empty
    table gives an empty result. A column ``fim`` is replaced.
    """
    draws = _Draws(seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= REARRANGED), "plain")
        .when(draws[3] % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    cuts = docs.withColumn("fim", F.struct(_cuts(text, draws[0], draws[1]).alias("cuts"), form.alias("form")))
    first, second = F.col("fim.cuts.first").cast("int"), F.col("fim.cuts.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (
        F.when(F.col("fim.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("fim.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    cut_up = F.col("fim.form") != "plain"
    return cuts.withColumn(
        "fim",
        F.struct(
            F.col("fim.cuts.n").alias("n"),
            F.col("fim.form").alias("form"),
            F.when(cut_up, F.col("fim.cuts.first")).alias("prefix_chars"),
            F.when(cut_up, F.col("fim.cuts.second") - F.col("fim.cuts.first")).alias("middle_chars"),
            output.alias("output"),
        ),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an output of."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substring(output, F.instr(output, start) + len(start), F.length(output))
        return rest if end is None else F.substring(rest, F.lit(1), F.instr(rest, end) - 1)

    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and checksums of every document's training text, and of the text restored from it."""
    done = fill_in_middle(read_documents(spark, folder).select("doc_id", "text"))
    return done.select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
