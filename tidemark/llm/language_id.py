"""Language identification with string kernels.

Two texts are as alike as the short byte sequences they share: the blended-spectrum presence kernel
counts the sequences of one to ``LONGEST`` bytes that both have, over the geometric mean of how many
each has. Kernel ridge regression, one language against the rest, learns from a bounded sample of
labelled texts. It sees a text through its kernels with a few landmark texts (Nyström), so the
model stays small however many texts it learned from.

Because the kernel is linear in the presence of sequences, landmarks and coefficients fold into one
matrix of sequences by languages; a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_documents, with_places

LONGEST = 3
#: Sequences are hashed into this many slots.
SLOTS = 1 << 15
LANDMARKS = 200
TRAINING_DOCUMENTS = 2_000
RIDGE = 1e-2
UNDETERMINED = "und"
_BATCH = 256


def presence(text: str) -> np.ndarray:
    """Which slots the text's byte sequences fall into, in lower case."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    present = np.zeros(SLOTS, bool)
    code = np.zeros(len(data) + 1, np.uint32)
    for length in range(1, LONGEST + 1):
        code = code[:-1] * np.uint32(257) + data[length - 1 :] + np.uint32(1)
        present[(code * np.uint32(2654435761)) >> np.uint32(17)] = True
    return present


def _normalised(texts: list[str]) -> np.ndarray:
    """One row for each text, such that products of rows are kernels."""
    rows = np.array([presence(text) for text in texts], np.float32).reshape(len(texts), SLOTS)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots by languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """For each text its language and the share of the evidence that speaks for it."""
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        lettered = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        for start in range(0, len(lettered) if self.languages else 0, _BATCH):
            chosen = lettered[start : start + _BATCH]
            votes = _normalised([texts[i] for i in chosen]) @ self.weights
            shares = np.exp(4 * (votes - votes.max(axis=1, keepdims=True)))
            shares /= shares.sum(axis=1, keepdims=True)
            for i, best, share in zip(chosen, votes.argmax(axis=1), shares.max(axis=1), strict=True):
                found[i], scores[i] = self.languages[best], float(share)
        return found, scores


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on the kernels with evenly chosen landmarks; targets are 1 and -1."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    rows = _normalised(texts)
    landmarks = rows[np.unique(np.linspace(0, len(rows) - 1, LANDMARKS).astype(int))]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    seen = (rows @ landmarks.T) @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    ridge = RIDGE * len(rows) * np.eye(seen.shape[1])
    coefficients = np.linalg.solve(seen.T @ seen + ridge, seen.T @ targets)
    return LanguageModel(names, (landmarks.T @ (whiten @ coefficients)).astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def train(docs: DataFrame, as_read: bool = False) -> LanguageModel:
    """Fit a model to a bounded, even sample of the ``docs`` that have a ``lang`` and are not held out.

    The rows are chosen without their texts, so the driver gets ``TRAINING_DOCUMENTS`` texts however
    many documents there are. See :func:`~tidemark.llm.tables.with_places` for ``as_read``.
    """
    placed, place = with_places(docs, as_read)
    chosen = (
        placed.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(F.xxhash64("doc_id").alias("order"), F.col(place).alias("chosen"))
        .orderBy("order", "chosen")
        .limit(TRAINING_DOCUMENTS)
    )
    # No more than TRAINING_DOCUMENTS places.
    rows = placed.join(F.broadcast(chosen), placed[place] == chosen["chosen"]).select("order", "text", "lang").collect()
    rows.sort(key=lambda row: (row["order"], row["text"], row["lang"]))
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to ``docs`` the struct ``language``: ``name`` and ``score`` (0 to 1).

    Texts that are NULL or have no letter are ``und`` with score 0. A column ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("name string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return docs.withColumn("language", identified("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model trained on those that are not held out."""
    docs = read_documents(spark, folder)
    model = train(docs, as_read=True)
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
