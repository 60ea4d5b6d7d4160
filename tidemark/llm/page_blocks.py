"""Leaf blocks of web pages: the smallest pieces of a page that stand on lines of their own."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul button label".split()
)
#: Elements whose content is never text.
SILENT = frozenset("script style noscript template iframe object svg math canvas textarea".split())
#: What an opening tag closes if it is still open inside the same list or table.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
_NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text of a block, the names on the way to it (tags, and words of classes, ids and roles), the
    tag it stands in, and how many of its characters are links."""

    text: str
    names: frozenset[str]
    tag: str
    linked: int


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Elements share their parent's set of names unless they add to it, so deep pages stay small.
        self.open: list[tuple[str, frozenset[str]]] = []
        self.depth: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.silent: str | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, names = self.open[-1] if self.open else ("", frozenset())
            self.blocks.append(Block(text, names, tag, self.linked))
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.links = 0
            if tag == "hr":
                return
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in CLOSES.get(tag, ())):
                self.depth[self.open.pop()[0]] -= 1
            names = {tag}
            for key, value in attrs:
                if value and key in ("class", "id", "role"):
                    names.update("." + name for name in _NAME.findall(value.lower()))
            around = self.open[-1][1] if self.open else frozenset()
            self.open.append((tag, around if names <= around else around | names))
            self.depth[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = None
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            while self.depth[tag]:
                closed = self.open.pop()[0]
                self.depth[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order; character references are decoded, white space is single."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
