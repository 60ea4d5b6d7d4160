"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a row of sentences. Each sentence gets a probability from its words, and a document
is toxic if any of its passages is: the probabilities of a few neighbouring sentences are combined by
noisy-or, with a small leak for labels that no sentence explains. Training fits the word weights to the documents'
labels through this combination, so it finds out by itself which sentences the labels mean, and
the model then points at them.

A sentence counts only by what its words lift above the chance of a sentence without any weighted
word, and faint hints add up within a passage but not over a whole document. So long clean documents
stay clean, whatever their length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_documents, read_labels

#: Labelled documents to learn from at most, an even sample by their ids' hashes.
TRAINING_DOCUMENTS = 4_000
#: A word needs this many training documents to get a weight.
MIN_DOCUMENTS = 3
#: Log-odds of a sentence without any weighted word.
BASE = -9.0
#: So many neighbouring sentences count together. Ordinary prose has faint hints everywhere, which
#: would make any text toxic that is long enough.
PASSAGE = 10
LEAK = 0.03
STEPS = 150
SPARSITY = 0.02
SENTENCE_END = re.compile(r"[.!?。！？]+\s|\n")
WORD = re.compile(r"\w+")


#: Longer words also count by their first letters, which inflected and compound words share.
STEM = 4


def features(sentence: str) -> set[str]:
    """The words of a sentence and the stems of its longer ones, in lower case."""
    words = set(WORD.findall(sentence.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if s]


def lift(odds: np.ndarray) -> np.ndarray:
    """What each sentence adds to the noisy-or: nothing unless its words raise it above the base chance."""
    return np.maximum(np.logaddexp(0, odds) - np.logaddexp(0, BASE), 0)


def worst_passages(lifts: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """The largest sum over neighbouring sentences in each document; ``document`` has each sentence's, ascending."""
    sums = np.concatenate(([0.0], np.cumsum(lifts)))
    ends = np.arange(1, len(lifts) + 1)
    starts = np.maximum(ends - PASSAGE, np.searchsorted(document, document))
    worst = np.zeros(documents)
    np.maximum.at(worst, document, sums[ends] - sums[starts])
    return worst


@dataclass
class SentenceModel:
    """Log-odds that each known word adds to its sentence."""

    weights: dict[str, float]

    def _lifts(self, parts: list[str]) -> np.ndarray:
        known = self.weights
        return lift(np.array([BASE + sum(known[word] for word in known.keys() & features(part)) for part in parts]))

    def sentence_scores(self, text: str | None) -> list[tuple[float, str]]:
        """Each sentence of a text with its probability of being toxic."""
        parts = sentences(text)
        return list(zip((-np.expm1(-self._lifts(parts))).tolist(), parts, strict=True))

    def score(self, text: str | None) -> tuple[float, str | None]:
        """The probability of the document's worst passage, and its worst sentence if that is likelier toxic than not."""
        parts = sentences(text)
        if not parts:
            return 0.0, None
        lifts = self._lifts(parts)
        passage = worst_passages(lifts, np.zeros(len(parts), int), 1)[0]
        worst = int(lifts.argmax())
        return float(-np.expm1(-passage)), parts[worst] if lifts[worst] > np.log(2) else None


def fit(texts: list[str | None], toxic: list[int]) -> SentenceModel:
    """Fit the word weights to the documents' labels by gradient steps on the noisy-or likelihood."""
    labels = np.array(toxic, bool)
    bags = [[features(s) for s in sentences(text)] for text in texts]
    seen: dict[str, list[int]] = {}
    for bag, label in zip(bags, toxic, strict=True):
        for word in set().union(*bag):
            seen.setdefault(word, [0, 0])[label] += 1
    vocabulary = {word: i for i, word in enumerate(sorted(w for w, n in seen.items() if sum(n) >= MIN_DOCUMENTS))}
    if not vocabulary or labels.all() or not labels.any():
        return SentenceModel({})
    counts = np.array([seen[word] for word in vocabulary], float)
    rates = (counts + 0.5) / (np.array([(~labels).sum(), labels.sum()]) + 1)
    # Start from how much likelier toxic documents are to have the word, if chance doesn't explain it.
    surplus = counts[:, 1] - counts.sum(axis=1) * labels.mean()
    weights = np.where(surplus > 2 * np.sqrt(counts.sum(axis=1) * labels.mean()), 2 * np.log(rates[:, 1] / rates[:, 0]), 0.0)

    document = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    flat = [[vocabulary[word] for word in sentence if word in vocabulary] for bag in bags for sentence in bag]
    sentence = np.repeat(np.arange(len(flat)), [len(words) for words in flat])
    word = np.array([i for words in flat for i in words], int)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = BASE + np.bincount(sentence, weights[word], len(flat))
        chance = 1 / (1 + np.exp(-odds))
        clean = (1 - LEAK) * np.exp(-worst_passages(lift(odds), document, len(bags)))
        pull = np.where(labels, clean / np.maximum(1 - clean, 1e-9), -1.0)
        gradient = np.bincount(word, (pull[document] * chance)[sentence], len(weights)) / np.sqrt(len(bags))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        weights = weights + 0.1 * move
        weights = np.sign(weights) * np.maximum(np.abs(weights) - SPARSITY * 0.1 * 5, 0)
    return SentenceModel({w: float(weights[i]) for w, i in vocabulary.items() if abs(weights[i]) > 0.05})


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit a model to a bounded sample of the documents with a label that are not held out.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1; NULL labels
    are left out). Without examples of both kinds the model finds nothing toxic.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(TRAINING_DOCUMENTS)
    )
    # No more than TRAINING_DOCUMENTS pairs of numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["toxic"], row["text"] or ""))
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows])


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add to ``docs`` the struct ``toxicity``: ``score`` (0 to 1) and the worst ``sentence``, if any is toxic.

    NULL and empty texts have no sentence and score 0. A column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, sentence string")
    def scored(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in scores], pa.float64()), pa.array([s for _, s in scores], pa.string())],
            ["score", "sentence"],
        )

    return docs.withColumn("toxicity", scored("text"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document by a model trained on the labelled ones that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = train(docs, read_labels(spark, folder))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.sentence",
    )
