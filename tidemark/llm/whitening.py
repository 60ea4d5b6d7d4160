"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Every partition keeps the eigenvalues and eigenvectors of its vectors' scatter around their mean. New
vectors come in blocks; a block's scatter is also that of a few rows, no more than a vector has entries,
and each of them is added as a matrix of rank one. The new eigenvalues are then the roots of a secular
equation, one between each two old ones. Directions that the row doesn't touch, or that share an
eigenvalue, are deflated: they stay as they are. The spectra of partitions are combined in groups,
again by updates of rank one. Rounding adds up over the updates, so a last pass projects all vectors
on the eigenvectors found and corrects these by the covariance that is left between the projections
(Rayleigh-Ritz).

No task or driver ever holds more than a few square matrices of the vectors' length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

COMPONENTS = 32
#: Spectra that one task combines.
FAN_IN = 8
#: Steps towards a root at most, and how near it they end.
STEPS, NEAR = 60, 1e-11
#: Parts of an update below this share of the spectrum's size don't change it.
TINY = 1e-15


@dataclass
class Spectrum:
    """Vectors seen so far: how many, their mean, and their scatter around it as eigenpairs."""

    n: int
    mean: np.ndarray
    values: np.ndarray  # rising
    axes: np.ndarray  # eigenvectors in columns

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vectors: np.ndarray) -> None:
        """Take in a block of vectors."""
        mean = vectors.mean(axis=0)
        self._take_in(len(vectors), mean, np.linalg.qr(vectors - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Take in all that another spectrum has seen."""
        self._take_in(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.axes.T)

    def _take_in(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with this mean, whose scatter around it is that of ``rows`` around zero."""
        apart, both = mean - self.mean, self.n + n
        for row in (*rows, apart * math.sqrt(self.n * n / both)):
            self._add_rank_one(row)
        self.mean = self.mean + apart * (n / both)
        self.n = both

    def _add_rank_one(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` with itself to the scatter."""
        part = row @ self.axes
        size = max(self.values[-1], part @ part)
        if size == 0:
            return
        part[np.abs(part) <= TINY * math.sqrt(size)] = 0
        touched = np.flatnonzero(part)
        for i, j in zip(touched, touched[1:], strict=False):
            if self.values[j] - self.values[i] <= TINY * size:
                # Turn the first of two axes with one eigenvalue away from the row.
                length = math.hypot(part[i], part[j])
                turn = np.array([[part[j], part[i]], [-part[i], part[j]]]) / length
                self.axes[:, [i, j]] = self.axes[:, [i, j]] @ turn
                part[i], part[j] = 0, length
        live = np.flatnonzero(part)
        poles, weights = self.values[live], part[live] ** 2
        distance = poles - poles[:, None] - _rises(poles, weights)[:, None]
        turn = part[live] / distance
        turn /= np.linalg.norm(turn, axis=1, keepdims=True)
        self.values[live] = poles - np.diag(distance)
        self.axes[:, live] = self.axes[:, live] @ turn.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]


def _rises(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How far above its pole each root of 1 + sum(weights / (poles - x)) lies.

    A root lies between its pole and the next, the last at most the sum of the weights above its pole.
    A step solves a simpler equation: the terms of the poles up to the root's own become a constant
    and one fraction that agree with them in value and slope, and so do those of the poles beyond.
    Where it would leave the bounds known so far, they are halved instead.
    """
    gaps = poles - poles[:, None]
    room = np.append(np.diff(poles), weights.sum())
    low, high = np.zeros_like(room), room.copy()
    rise = room / 2
    for _ in range(STEPS):
        inverse = 1 / (gaps - rise[:, None])
        share = weights * inverse
        slope = share * inverse
        beyond = np.triu(slope, 1).sum(axis=1)
        before, left = slope.sum(axis=1) - beyond, room - rise
        value = 1 + share.sum(axis=1)
        low, high = np.where(value < 0, rise, low), np.where(value < 0, high, rise)
        near, far = before * rise**2, beyond * left**2
        constant = value + before * rise - beyond * left
        linear = constant * room + near + far
        root = np.sqrt(np.maximum(linear**2 - 4 * constant * near * room, 0))
        with np.errstate(all="ignore"):
            step = np.where(linear > 0, 2 * near * room / (linear + root), (linear - root) / (2 * constant))
        near_enough = NEAR * room
        inside = (step >= low - near_enough) & (step <= high + near_enough)
        step = np.where(inside, np.clip(step, low, high), (low + high) / 2)
        done = np.abs(step - rise) <= near_enough
        rise = step
        if done.all():
            break
    return np.clip(rise, TINY * room, (1 - TINY) * room)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows."""
    column = batch.column(batch.schema.get_field_index("vector"))
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"The vectors have different lengths, for example {lengths[0]} and {lengths[-1]}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors, if it has any, and their exact sum."""
    spectrum, total = None, 0
    for batch in batches:
        if len(batch):
            vectors = _vectors(batch)
            spectrum = spectrum or Spectrum.empty(vectors.shape[1])
            spectrum.add(vectors)
            total = total + vectors.sum(axis=0)
    if spectrum is not None:
        yield _spectrum_row(spectrum, total)


_SPECTRUM = "n long, total array<long>, mean array<double>, values array<double>, axes array<double>"


def _spectrum_row(spectrum: Spectrum, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "n": [spectrum.n],
        "total": [total],
        "mean": [spectrum.mean],
        "values": [spectrum.values],
        "axes": [spectrum.axes.ravel()],
    })


def _combined(rows: pa.Table) -> pa.Table:
    """A few spectra as one."""
    found, total = None, 0
    for row in rows.to_pylist():
        axes = np.array(row["axes"]).reshape(len(row["mean"]), -1)
        spectrum = Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), axes)
        total = total + np.array(row["total"])
        if found is None:
            found = spectrum
        else:
            found.merge(spectrum)
    return pa.Table.from_batches([_spectrum_row(found, total)])


def _spectrum(vectors: DataFrame) -> Row | None:
    """The spectrum of all vectors, combined from those of the partitions in groups of ``FAN_IN``."""
    spectra = stored(vectors.mapInArrow(_spectra, _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        numbered = spectra.withColumn("number", F.row_number().over(Window.orderBy("n", "total")))
        group = F.pmod("number", F.lit(math.ceil(left / FAN_IN)))
        spectra = stored(numbered.groupBy(group).applyInArrow(_combined, _SPECTRUM), "spectra")
    return spectra.first()


def _second_moments(vectors: DataFrame, n: int, total: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' projections on the ``axes``; each vector is centred first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if len(batch):
                projected = (n * _vectors(batch) - total) / n @ axes
                found += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"place": np.arange(found.size), "product": found.ravel()})

    sums = vectors.mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product").alias("sum"))
    found = np.zeros(axes.shape[1] ** 2)
    for row in sums.collect():  # a square of the vectors' length
        found[row["place"]] = row["sum"]
    return found.reshape(axes.shape[1], axes.shape[1]) / n


@dataclass
class Whitening:
    """What :func:`fit` found: ``project`` has one column per component."""

    n: int
    total: np.ndarray
    project: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the strongest components of all ``vectors``, or None if there are no vectors.

    ``vectors`` has a column ``vector`` of whole numbers, all of one length. Directions in which the
    vectors don't differ have no components.
    """
    found = _spectrum(vectors)
    if found is None:
        return None
    n, total = found["n"], np.array(found["total"])
    axes, _ = np.linalg.qr(np.array(found["axes"]).reshape(len(total), -1))
    values, turn = np.linalg.eigh(_second_moments(vectors, n, total, axes))
    values, axes = values[::-1], (axes @ turn)[:, ::-1]
    kept = np.flatnonzero(values > 1e-12 * max(values[0], TINY))[:components]
    # Of the two signs, the one that makes the largest entry positive.
    axes = axes[:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(kept))])
    project = axes / np.sqrt(values[kept])
    left = _second_moments(vectors, n, total, project) - np.eye(len(kept))
    return Whitening(n, total, project, values[kept] / values.sum(), float(np.abs(left).max(initial=0.0)))


_WHITENED = "key long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, one row per ``key`` and component (from 1, the strongest).

    ``vectors`` has ``key`` and ``vector``: whole numbers (see :func:`quantised`), all of one length.
    ``deviation`` is the square of the vector's distance from the mean times the number of vectors
    ``n``, both times ``n``, exact while it fits a long. ``explained`` is the component's share of the variance
    and ``identity_error`` how far the covariance of the result is from the identity at most. Repeated
    rows count each time. Without vectors, or if all are equal, the result is empty.
    """
    model = fit(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], _WHITENED)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.project.shape[1]
        for batch in batches:
            if not len(batch):
                continue
            apart = model.n * _vectors(batch) - model.total
            rows = len(apart)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(batch.schema.get_field_index("key")).take(pa.array(np.repeat(np.arange(rows), width))),
                "component": np.tile(np.arange(1, width + 1, dtype=np.int32), rows),
                "n": np.full(rows * width, model.n),
                "deviation": np.repeat((apart**2).sum(axis=1), width),
                "whitened": (apart / model.n @ model.project).ravel(),
                "explained": np.tile(model.explained, rows),
                "identity_error": np.full(rows * width, model.identity_error),
            })

    return vectors.mapInArrow(project, _WHITENED)


def quantised(embedding: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """An embedding as whole numbers: ``steps`` to the unit, moved up by ``offset``.

    NULL for an embedding that is NULL, empty, or has an entry that is NULL or not finite.
    """
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    entries = F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))
    return F.when(finite & (F.size(embedding) > 0), entries)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select(F.col("vec_id").alias("key"), quantised(F.col("embedding")).alias("vector"))
    return whiten(stored(vectors.filter("vector IS NOT NULL"), "vectors")).withColumnRenamed("key", "vec_id")
