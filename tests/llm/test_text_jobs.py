"""SimHash groups, packing, page texts and the two classifiers, on small made-up inputs.

The insults and the foreign-looking words are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidemark.llm import language_id, main_text, simhash_dedup, token_matrices, toxicity, window_packing
from tidemark.llm.components import smallest_reachable
from tidemark.llm.page_blocks import leaf_blocks
from tidemark.llm.tokens import SEPARATOR, default_vocabulary, encode, load_encoding, sentence_marks

ODD_TEXTS = [
    None, "", " \n ", "word", "A b. C d!\n\nE f?", "né à 東京。x", "<|endoftext|> in a text", "x" * 5000,
    "One more sentence here. " * 900, "tail  \t spaces   ", "it's 3.14, isn't it", "é" * 300,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(ODD_TEXTS * 4)]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], "doc_id long, text string, row string, value string")


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_published_tokenizer(reference):
    encoding = load_encoding(default_vocabulary())
    for text in filter(None, ODD_TEXTS):
        assert encode(encoding, text).tolist() == [*reference.encode(text, add_special_tokens=False).ids, SEPARATOR]


def test_windows_hold_every_token_once(docs, reference):
    pieces = window_packing.pack_windows(docs.coalesce(2)).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        documents[piece.doc_id].append(piece)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window_packing.WINDOW
    for row in docs.collect():
        ids = np.array([*reference.encode(row.text or "", add_special_tokens=False).ids, SEPARATOR], "<u4")
        end = 0
        for piece in sorted(documents[row.doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (end, len(ids))
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : end].tobytes())
        assert end == len(ids)


def test_cuts_cost_as_little_as_any():
    draw = random.Random(5)
    for _ in range(60):
        positions = np.array(sorted({0, *draw.choices(range(1, 60), k=draw.randint(10, 25)), 20, 40, 60}))
        costs = np.array([draw.choice((0.0, 1.0, 5.0)) for _ in positions])
        window = 24
        best = {0: 0.0}
        for position, cost in zip(positions[1:].tolist(), costs[1:].tolist(), strict=True):
            best[position] = cost + min(
                spent + window - (position - before) for before, spent in best.items() if position - before <= window
            )
        cuts = window_packing.cheapest_cuts(positions, costs, window, last=False)
        cost_at = dict(zip(positions.tolist(), costs.tolist(), strict=True))
        spent = sum(window - (b - a) + cost_at[b] for a, b in zip(cuts, cuts[1:], strict=False))
        assert spent == min(best[p] for p in best if p >= 60 - window)


def test_best_fit_decreasing_takes_the_tightest_row():
    draw = random.Random(3)
    sizes = [draw.randint(1, 50) for _ in range(300)]
    free, expected = [], []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [space for space in free if space >= sizes[piece]]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 50) - sizes[piece])
        expected.append(free[-1])
    rows = token_matrices.best_fit_decreasing(sizes, 50)
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_matrices_give_back_every_document(docs):
    encoding = load_encoding(default_vocabulary())
    found = defaultdict(dict)
    for row in token_matrices.pack_matrices(docs).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(positions) == token_matrices.ROW
        for doc_id, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:], strict=False):
            found[doc_id][start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for row in docs.collect():
        parts = found[row.doc_id]
        assert np.concatenate([parts[start] for start in sorted(parts)]).tolist() == encode(encoding, row.text).tolist()


def test_sentence_marks_know_a_full_stop():
    encoding = load_encoding(default_vocabulary())
    ends, begins = sentence_marks(default_vocabulary())
    stop, word = encoding.encode("."), encoding.encode(" The")
    assert ends[stop].all() and begins[word].all() and not ends[word].any()


def _components(values, radius):
    group = {value: value for value in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {value: new if top == old else top for value, top in group.items()}
    return group


@pytest.mark.parametrize("members", [5_000, 2])
def test_near_duplicates_lose_no_link(spark, monkeypatch, members):
    monkeypatch.setattr(simhash_dedup, "SHARD_MEMBERS", members)
    draw = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64)) if draw.random() < 0.8 else 7
    signed = spark.createDataFrame([(value - (value >> 63 << 64),) for value in values], "value long")
    roots = {r.node: r.root for r in smallest_reachable(simhash_dedup.link_fingerprints(signed)).collect()}
    groups = defaultdict(set)
    for value in values:
        node = value - (value >> 63 << 64)
        groups[roots.get(node, node)].add(value)
    expected = defaultdict(set)
    for value, top in _components(sorted(values), 2).items():
        expected[top].add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_near_duplicates_of_odd_documents(docs):
    marked = simhash_dedup.near_duplicates(docs, docs.columns).collect()
    assert len(marked) == docs.count()
    assert all(row.component_id == 0 for row in marked if row.row.doc_id is not None and row.row.doc_id % 12 < 3)
    groups = {row.component_id for row in marked}
    assert sum(row.kept for row in marked) == len(groups)
    assert simhash_dedup.fingerprint("Aé B") == simhash_dedup.fingerprint(" aé\tb\n") != 0
    assert simhash_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B&hellip;</h1><p>First   line<br>goes on, with <b>bold</b> text.<p>Second&#33; It is not closed.
<aside class=related><a href=/x>Read this</a></aside></article>
<section id="comments"><p>I liked this text a lot, thank you.</p></section><footer>&copy; Us</footer>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", None), (4, "<", None)], "page_id long, html string, text string")
    texts = {row.page_id: row.text for row in main_text.extract_main_text(pages).collect()}
    assert texts[1] == "A & B…\nFirst line goes on, with bold text.\nSecond! It is not closed."
    assert texts[2] == texts[3] == ""


def test_field_labels_held_out_pages():
    field, right, total = main_text.train(300), 0, 0
    for seed in range(10_000, 10_100):
        html, texts = main_text.labelled_page(seed)
        blocks = leaf_blocks(html)
        for block, kept in zip(blocks, field.label(blocks), strict=True):
            right += kept == (block.text in texts and "title" not in block.names)
            total += 1
    assert right > 0.97 * total


def test_toxicity_finds_the_sentence(spark, data_dir):
    draw, words = random.Random(2), [f"word{i}" for i in range(300)]

    def text(toxic):
        lines = [" ".join(draw.choices(words, k=8)) for _ in range(draw.randint(1, 40))]
        if toxic:
            lines.insert(draw.randrange(len(lines) + 1), f"you are a {draw.choice(('blargh', 'snurf'))} indeed")
        return ". ".join(lines)

    labels = [i % 5 == 0 for i in range(600)]
    model = toxicity.fit([text(label) for label in labels], [int(label) for label in labels])
    scored = [(label, model.score(text(label))) for label in labels]
    assert all((score >= 0.5) == label for label, (score, _) in scored)
    assert all("blargh" in where or "snurf" in where for label, (_, where) in scored if label)
    assert model.score(None) == model.score("") == (0.0, None)
    assert model.score(". ".join(words * 200))[0] < 0.5
    rows = toxicity.toxic_documents(spark, f"{data_dir}/sf0.1").join(
        toxicity.read_labels(spark, f"{data_dir}/sf0.1"), "doc_id"
    ).filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) > 0.96 * len(rows)


def test_length_alone_makes_no_text_toxic():
    model = toxicity.SentenceModel({"blargh": 13.0, "hint": 3.0, "calm": -2.0})
    for line in ("plain words", "a hint of it", "calm words"):
        lines = [line] * 60_000
        score, where = model.score("\n".join(lines))
        assert score < 0.5 and where is None
        lines[40_000] = "you blargh"
        score, where = model.score("\n".join(lines))
        assert score > 0.9 and where == "you blargh"
    assert [score for score, _ in model.sentence_scores("plain words\ncalm words")] == [0.0, 0.0]


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = language_id.document_languages(spark, folder).join(
        language_id.read_documents(spark, folder).select("doc_id", "lang"), "doc_id"
    ).filter("held_out").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)
    model = language_id.fit(["the cat and the dog", "der Hund und die Katze"] * 5, ["en", "de"] * 5)
    assert model.predict(["the dog", None, "123 !", ""])[0] == ["en", "und", "und", "und"]
    assert language_id.fit([], []).predict(["text"]) == (["und"], [0.0])


def test_deeply_nested_pages_take_little_time():
    page = '<div class="a">' * 100_000 + "deep" + "</section>" * 100_000 + "</div>" * 50_000 + "less"
    blocks = leaf_blocks(page)
    assert [(block.text, sorted(block.names), block.tag) for block in blocks] == [
        ("deep", [".a", "div"], "div"), ("less", [".a", "div"], "div")
    ]


def test_labels_are_the_best_of_all_labellings():
    draw = random.Random(8)
    page = "<h1>One.</h1><nav><a>two</a></nav><p>Three</p><ul><li>four</li><li>five |</li></ul><p>Six six six.</p>"
    blocks = leaf_blocks(page)
    features = [(*main_text._path_features(b.names, b.tag), *main_text._text_features(b)) for b in blocks]
    for _ in range(50):
        weights = {name: draw.gauss(0, 2) for block in features for name in block}
        pairs = [[draw.gauss(0, 2) for _ in range(2)] for _ in range(2)]

        def total(labels):
            odds = sum(weights[name] for block, kept in zip(features, labels, strict=True) if kept for name in block)
            return odds + sum(pairs[a][b] for a, b in zip(labels, labels[1:], strict=False))

        best = max(itertools.product((False, True), repeat=len(blocks)), key=total)
        assert main_text.BlockField(weights, pairs).label(blocks) == list(best)


def test_fingerprint_bits_are_majorities():
    for text in ("A b c d e F", "one", "two  words", "x " * 40, " ".join(f"w{i % 17}" for i in range(90)), "é Ü ß ı"):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
        bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
        assert simhash_dedup.fingerprint(text) == sum(1 << bit for bit, is_set in enumerate(bits) if is_set)


def test_kernels_count_shared_sequences():
    def sequences(text):
        data = text.lower().encode()
        return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    one, other = "The cat sat", "the bat ATE é"
    a, b = sequences(one), sequences(other)
    kernel = language_id._normalised([one, other])
    assert float(kernel[0] @ kernel[1]) == pytest.approx(len(a & b) / np.sqrt(len(a) * len(b)))
