"""Exact dedup, host quality, mixing and sharding against plain statements of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, host_quality, mixing, shard_shuffle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"
SPACE = r"[\x20\x09-\x0D]+"

TEXTS = [
    None, "", " \n\t ", "one", "a b", "a  b", "a\tb\n", "a b c a b c", "same line\nother\nsame line\n\n \n",
    "tick tock " * 40, "é ü # $ |", "word " * 60, " ".join(f"w{i}" for i in range(3000)), "x" * 50_000,
    " ".join(f"v{i % 70}" for i in range(90)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, each in several sources, with columns whose names the jobs use themselves."""
    rows = [
        (i, TEXTS[i % len(TEXTS)], None, None if i % 11 == 0 else f"s{i % 3}", None, "clash", "clash")
        for i in range(90)
    ]
    return spark.createDataFrame([*rows, (None, "one", None, "s1", 3, None, None), rows[-1]], SCHEMA)


def test_exact_duplicates_keep_the_smallest_id(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(SPACE, " ", row.text or "")].append(row.doc_id)
    for short_digest in (False, True):
        # Digests of two letters make different texts share them.
        digest = (lambda text: F.substring(F.sha2(text, 256), 1, 1)) if short_digest else exact_dedup.sha256
        marked = exact_dedup.mark_duplicates(docs, digest=digest, files_per_batch=1).collect()
        assert len(marked) == docs.count()
        for row in marked:
            group = groups[re.sub(SPACE, " ", row.row.text or "")]
            assert row.keep_id == min(i for i in group if i is not None)
            assert row.group_size == len(group)
        assert sum(row.kept for row in marked) == len(groups)
        assert all(row.keep_id == row.row.doc_id for row in marked if row.kept)
    text = re.sub(SPACE, " ", "a\tb\n")
    assert hashlib.sha256(text.encode()).hexdigest() in {row.digest for row in exact_dedup.mark_duplicates(docs).collect()}


def test_dedup_state_survives_between_runs(spark, tmp_path):
    def land(ids, text):
        rows = [(text, False, i, i) for i in ids]
        spark.createDataFrame(rows, "digest string, unknown boolean, id long, locator long").write.mode("append").parquet(f"{tmp_path}/in")

    land([5, 6], "a")
    exact_dedup.digest_state(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    land([3], "a")
    land([9], "b")
    query = exact_dedup._state_session(spark)
    assert query.conf.get("spark.sql.streaming.stateStore.providerClass") == exact_dedup.ROCKSDB
    state = exact_dedup.digest_state(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    assert {(r.digest, r.first.id, r.members) for r in state.collect()} == {("a", 3, 3), ("b", 9, 1)}


def _measures(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    repeated = sum(n - 1 for n in lines.values())
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_equal_a_plain_count(docs):
    judged = host_quality.apply_rules(docs, columns=["doc_id", "text"]).collect()
    assert len(judged) == docs.count()
    for row in judged:
        expected = _measures(row.doc.text)
        assert tuple(row[name] for name in host_quality.MEASURES) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_a_host_of_junk_takes_its_good_documents_along(spark):
    good, junk = " ".join(f"w{i}" for i in range(60)), "junk"
    rows = [(i, junk if i % 100 else good, "bad") for i in range(300)]
    rows += [(1000 + 10 * h + i, good if i else junk, f"fine{h}") for h in range(20) for i in range(10)]
    rows += [(5000, junk, "tiny"), (5001, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row.doc_id for row in host_quality.keep_good(docs).collect()}
    assert kept == {i for i, text, source in rows if text == good and source != "bad"}
    assert kept == {row.doc.doc_id for row in host_quality.apply_rules(docs).filter("kept").collect()}


def _targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    budget, target, free = sum(sizes.values()), {}, set(names)
    while free:
        level = (budget - sum(target.values())) / sum(weight[name] for name in free)
        over = {name for name in free if weight[name] * level > 3 * sizes[name]}
        target |= {name: 3.0 * sizes[name] for name in over} or {name: weight[name] * level for name in free}
        free = free - over if over else set()
    return target


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i * 7 % 40), None if i % 9 == 0 else f"s{i % 4 if i % 50 else 7}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    mixed = mixing.fair_mix(docs, ["doc_id", "source"]).collect()
    assert len(mixed) == len(rows)
    expected = _targets(sizes)
    for row in mixed:
        taken[row.row.source] += row.size * len(row.copies)
        assert len(row.copies) <= 3
        assert row.target == pytest.approx(expected[row.row.source])
        assert row.source_size == sizes[row.row.source]
    assert all(abs(taken[name] - expected[name]) <= 40 for name in sizes)
    again = mixing.fair_mix(docs.repartition(3), ["doc_id"]).collect()
    assert {r.row.doc_id: len(r.copies) for r in again} == {r.row.doc_id: len(r.copies) for r in mixed}
    copies = Counter(row.doc_id for row in mixing.mix_documents(docs).collect())
    assert copies == Counter({r.row.doc_id: len(r.copies) for r in mixed if r.copies})


def test_shards_hold_every_row_once(docs, tmp_path):
    written = shard_shuffle.write_shards(docs, f"{tmp_path}/shards", shards=4, bucket_bytes=20_000).collect()
    assert Counter(tuple(r.row) for r in written) == Counter(map(tuple, docs.collect()))
    slots = defaultdict(list)
    for row in written:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_shuffle.write_shards(docs, f"{tmp_path}/again", shards=4, bucket_bytes=20_000).collect()
    assert {(r.shard, r.slot, r.row.doc_id) for r in again} == {(r.shard, r.slot, r.row.doc_id) for r in written}


def test_shard_checksums(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    texts = {row.doc_id: (row.text or "").encode() for row in documents.collect()}
    shards = shard_shuffle.shuffled_shards(spark, f"{data_dir}/odd").collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in shards} == {
        i: (len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    }


def test_empty_tables_give_empty_results(docs, tmp_path):
    none = docs.limit(0)
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert host_quality.keep_good(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert shard_shuffle.write_shards(none, f"{tmp_path}/none").count() == 0


def test_hash_clashes_change_no_count(docs, monkeypatch):
    def three_values(*words):
        return F.call_function("shiftleft", F.pmod(F.xxhash64(*words), F.lit(3)), F.lit(60))

    monkeypatch.setattr(host_quality, "window_hash", three_values)
    for row in host_quality.apply_rules(docs.filter("length(text) < 10000"), columns=["text"]).collect():
        assert tuple(row[name] for name in host_quality.MEASURES) == _measures(row.doc.text)
