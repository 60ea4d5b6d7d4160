"""Whitened embeddings against numpy's eigendecomposition of the covariance. Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening


def _covariance(x):
    apart = (x - x.mean(axis=0)).astype(float)
    return apart.T @ apart / len(x)


@pytest.mark.parametrize("kind", ["plain", "one vector mostly", "few", "constant entries", "equal"])
def test_rank_one_updates_give_the_spectrum(kind):
    x = np.random.default_rng(5).normal(0, 20, (200, 12)).round() + 1_000_000
    if kind == "one vector mostly":
        x[::2] = x[0]
    if kind == "constant entries":
        x[:, 4:] = 7
    if kind == "equal":
        x[:] = x[0]
    x = x[:5] if kind == "few" else x
    parts = []
    for part in np.array_split(x, 3):
        parts.append(whitening.Spectrum.empty(12))
        for block in np.array_split(part, 2):
            if len(block):
                parts[-1].add(block)
    for part in parts[1:]:
        parts[0].merge(part)
    scatter = _covariance(x) * len(x)
    rebuilt = parts[0].axes * parts[0].values @ parts[0].axes.T
    assert parts[0].n == len(x)
    assert np.abs(rebuilt - scatter).max() <= 1e-8 * max(scatter.max(), 1)
    assert np.abs(parts[0].axes.T @ parts[0].axes - np.eye(12)).max() < 1e-8


def _check(rows, x, components):
    """``rows`` hold the whitened components of the vectors ``x`` (key to vector)."""
    n, all_x = len(rows) // components, np.array([x[key] for key in sorted(x)])
    values, axes = np.linalg.eigh(_covariance(all_x))
    values, axes = values[::-1], axes[:, ::-1]
    total = [sum(int(v) for v in column) for column in all_x.T]
    signs = {}
    for row in rows:
        vector = [int(v) for v in x[row.key]]
        assert row.n == n
        assert row.deviation == sum((n * v - s) ** 2 for v, s in zip(vector, total, strict=True))
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-6)
        assert row.identity_error < 1e-8
        i = row.component - 1
        expected = (np.array(vector) - np.array(total) / n) @ axes[:, i] / np.sqrt(values[i])
        if abs(expected) > 1e-3:
            signs.setdefault(i, set()).add(np.sign(expected * row.whitened))
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
    assert all(len(found) == 1 for found in signs.values())


def test_odd_vectors(spark):
    x = np.random.default_rng(6).normal(0, 0.2, (90, 6)).astype(np.float32)
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(x)]
    rows += [(100, None, None), (101, [0.1, None, 0.0, 0.0, 0.0, 0.0], ""), (102, [float("nan")] * 6, ""), (103, [float("-inf")] * 6, "")]
    rows += [(104, [], ""), (105, rows[0][1], "a repeated vector")]
    docs = spark.createDataFrame(rows, "key long, embedding array<float>, component string").repartition(5)
    vectors = docs.withColumn("vector", whitening.quantised(docs.embedding)).filter("vector IS NOT NULL")
    found = whitening.whiten(vectors, components=4).collect()
    kept = {key: np.floor(64 * np.array(v, np.float64)) + 1_000_000 for key, v, _ in rows if key < 90 or key == 105}
    assert {row.key for row in found} == set(kept) and len(found) == 4 * len(kept)
    _check(found, kept, 4)
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.limit(1)).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    x = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if row.embedding and all(v is not None and np.isfinite(v) for v in row.embedding):
            x[row.vec_id] = np.floor(64 * np.array(row.embedding, np.float64)) + 1_000_000
    found = whitening.whitened_embeddings(spark, folder)
    assert found.columns[0] == "vec_id"
    _check(found.withColumnRenamed("vec_id", "key").collect(), x, 32)
