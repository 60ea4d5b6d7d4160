"""Fill-in-middle texts against a plain statement of the cuts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tidemark.llm import fill_in_middle as fim

TEXTS = [
    None, "", "a", " ", "two words", "it's 3 o'clock…", "é über Straße x", "𝒳 𝒴z", "a\u0000b\r\n\n", "x<P>y", "<S>", "<M",
    "<<P", "long " * 5_000, "y" * 30_000, "...", "tail<", "A1b2 " * 7,
]


def _plain(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_between_tokens_and_can_be_restored(spark, monkeypatch):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(12 * len(TEXTS))] + [(None, "no id", "x"), (4, "two words", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    done = fim.fill_in_middle(docs)
    found = done.select("doc_id", "text", "fim.*", fim.restored(done.fim.output, done.fim.form).alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _plain(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_equal_plain_counts():
    symbols = np.random.default_rng(3).integers(0, 4, 1_000).astype(np.uint8)
    matrix = fim.WaveletMatrix(symbols, 2)
    positions = np.array([0, 1, 63, 64, 65, 128, 999, 1_000])
    for symbol in range(4):
        assert list(matrix.rank(symbol, positions)) == [int((symbols[:p] == symbol).sum()) for p in positions]


@pytest.mark.parametrize("block", [1, 50])
def test_texts_in_one_block_do_not_touch(block, monkeypatch):
    monkeypatch.setattr(fim, "BLOCK_CHARS", block)
    texts = ["ab", "cd", "", "e f"]
    assert [s for s in fim._blocks([len(t) for t in texts])][-1].stop == 4
    tokens, places = fim.cut(texts, np.array([[1, 0], [1, 1], [5, 7], [2, 3]]))
    assert list(tokens) == [1, 1, 0, 3]
    assert places.tolist() == [[0, 2], [2, 2], [0, 0], [2, 3]]


def test_whole_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    for row in fim.rearranged_documents(spark, f"{data_dir}/odd").collect():
        expected = _plain(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == expected[:4]
        assert row.output_sha256 == hashlib.sha256(expected[4].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
