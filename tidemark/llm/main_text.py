"""The main text of web pages, by a linear-chain conditional random field over their blocks.

Every leaf block of a page is either main text or not. The field weighs what a block looks like
(the names of the elements around it, its length, its links, its punctuation) together with what
the blocks beside it are, because both kinds come in runs. Its weights are trained on labelled
pages by maximum likelihood; Viterbi decoding then finds the most likely labelling of a whole page.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.page_blocks import Block, leaf_blocks
from tidemark.llm.tables import read_pages

TRAINING_PAGES = 600
STEPS = 200
RIDGE = 1e-3

#: Names that sites give to what holds the main text.
MAIN = "content article post entry story body main text blog page prose markdown".split()
#: Names that sites give to everything else, by kind.
OTHER = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs skip links".split(),
    "header": "header masthead banner topbar branding logo tagline".split(),
    "footer": "footer copyright legal bottom colophon".split(),
    "aside": "sidebar aside widget related recommended trending popular secondary tags".split(),
    "div": (
        "ad ads advert advertisement sponsored sponsor promo cookie consent notice alert gdpr popup modal "
        "newsletter subscribe share social toolbar byline"
    ).split(),
    "form": "form search login signup contact".split(),
    "section": "comments comment replies reply discussion respond disqus responses feedback".split(),
}


def _prose(draw: random.Random, low: int, high: int) -> str:
    words = ["".join(draw.choices("aeioubcdfglmnprst", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
    for i in range(draw.randint(5, 15), len(words), 11):
        words[i - 1] += draw.choice((".", ",", ".", "!"))
    return " ".join(words).capitalize() + draw.choice((".", ".", ".", "", "?"))


def _other(draw: random.Random, tag: str) -> str:
    """A piece of a page that isn't main text: links, short lines, or whole sentences."""
    name = draw.choice(OTHER[tag])
    attribute = draw.choice((f' class="{name}"', f' id="{name}"', f' class="site-{name}"'))
    if tag in ("nav", "header", "footer", "aside") and draw.random() < 0.5:
        attribute = ""
    elif tag != "form" and draw.random() < 0.5:
        tag = "div"
    lines = [_prose(draw, 1, draw.choice((3, 8, 50))) for _ in range(draw.randint(1, 6))]
    if name in OTHER["nav"] or draw.random() < 0.3:
        inside = "<ul>" + "".join(f'<li><a href="#">{line}</a></li>' for line in lines) + "</ul>"
    else:
        inside = "".join(draw.choice(("<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "{}<br>")).format(x) for x in lines)
    return f"<{tag}{attribute}>{inside}</{tag}>"


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page laid out as sites do, and the texts of its blocks that are main text."""
    draw = random.Random(seed)
    blocks = [_prose(draw, 2, 12)] + [_prose(draw, 1, draw.choice((6, 40, 120))) for _ in range(draw.randint(1, 12))]
    shapes = ("<p>{}</p>",) * 6 + ("<p>{}", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<td>{}</td>", "<pre>{}</pre>", "<div>{}</div>")
    inside = [f"<h1>{blocks[0]}</h1>"] + [draw.choice(shapes).format(text) for text in blocks[1:]]
    for tag in ("aside", "div", "form", "section"):
        if draw.random() < 0.15:
            inside.insert(draw.randint(1, len(inside)), _other(draw, tag))
    name = draw.choice(MAIN)
    opening, closing = draw.choice(
        (("<article>", "</article>"), ("<main>", "</main>"), (f'<div class="{name}">', "</div>"), (f'<div id="{name}">', "</div>"), ("<main><article>", "</article></main>"), ("<div>", "</div>"))
    )
    before = [_other(draw, tag) for tag in ("header", "nav", "div") if draw.random() < 0.7]
    after = [_other(draw, tag) for tag in ("section", "aside", "form", "div", "footer") if draw.random() < 0.6]
    page = "".join(["<html><head><title>", blocks[0], "</title></head><body>", *before, opening, *inside, closing, *after])
    return page, set(blocks)


@lru_cache(maxsize=10_000)
def _path_features(names: frozenset[str], tag: str) -> tuple[str, ...]:
    return (*sorted(names), "in " + tag)


def _text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return (
        f"size {min(size.bit_length(), 10)}",
        f"linked {4 * min(block.linked, size) // size}",
        "sentence" if block.text[-1] in ".!?。！？" else "no sentence",
        "sign" if "©" in block.text or "|" in block.text else "no sign",
    )


@dataclass
class BlockField:
    """Weights towards main text: of features, of the first block, and of each pair of neighbours."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling of a page's blocks (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.pairs
        weights, out, main, back = self.weights, 0.0, 0.0, []
        for i, block in enumerate(blocks):
            odds = sum(weights.get(name, 0.0) for name in (*_path_features(block.names, block.tag), *_text_features(block)))
            if i:
                from_main = main + leave > out + stay_out, main + stay_in > out + enter
                back.append(from_main)
                out, main = max(main + leave, out + stay_out), max(main + stay_in, out + enter)
            main += odds
        labels = [main > out]
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1] if blocks else []

    def main_text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return "\n".join(block.text for block, kept in zip(blocks, self.label(blocks), strict=True) if kept)


def fit(pages: list[tuple[str, set[str]]]) -> BlockField:
    """Maximum likelihood by gradient steps; forward and backward sums run over all pages at once."""
    parsed = [(leaf_blocks(html), texts) for html, texts in pages]
    length = max(len(blocks) for blocks, _ in parsed)
    names: dict[str, int] = {}
    page, place, feature = [], [], []
    truth = np.zeros((len(parsed), length), int)
    real = np.zeros((len(parsed), length), bool)
    for n, (blocks, texts) in enumerate(parsed):
        for t, block in enumerate(blocks):
            real[n, t] = True
            truth[n, t] = block.text in texts and "title" not in block.names
            for name in (*_path_features(block.names, block.tag), *_text_features(block)):
                page.append(n), place.append(t), feature.append(names.setdefault(name, len(names)))
    at, feature = np.array(page) * length + np.array(place), np.array(feature)
    both = real[:, 1:]
    seen_pairs = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    parameters = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        odds = np.zeros((len(parsed), length, 2))
        odds[..., 1] = np.bincount(at, parameters[feature], real.size).reshape(real.shape)
        pairs = parameters[-4:].reshape(2, 2)
        forward, backward = odds.copy(), np.zeros_like(odds)
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1)
            forward[:, t] = np.where(real[:, t, None], forward[:, t], forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            passed = np.logaddexp.reduce(pairs + (odds + backward)[:, t + 1, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], passed, 0.0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        chance = np.where(real, np.exp(forward[..., 1] + backward[..., 1] - total), 0.0)
        joint = forward[:, :-1, :, None] + pairs + (odds + backward)[:, 1:, None, :] - total[..., None, None]
        expected = np.exp(np.where(both[..., None, None], joint, -np.inf)).sum(axis=(0, 1))
        gradient = np.append(
            np.bincount(feature, (truth - chance).ravel()[at], len(names)), (seen_pairs - expected).ravel()
        ) / len(parsed) - RIDGE * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return BlockField(dict(zip(names, parameters.tolist(), strict=False)), parameters[-4:].reshape(2, 2).tolist())


def train(pages: int = TRAINING_PAGES) -> BlockField:
    return fit([labelled_page(seed) for seed in range(pages)])


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """Add to ``pages`` the column ``text``, the main text of ``html``: one line for each block.

    NULL and empty pages, and pages without main text, give an empty text. A column ``text`` is
    replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train())

    @F.arrow_udf("string")
    def extracted(html: pa.Array) -> pa.Array:
        return pa.array([shared.value.main_text(page.as_py()) for page in html], pa.string())

    return pages.withColumn("text", extracted("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_pages(spark, folder)).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
