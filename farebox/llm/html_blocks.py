"""Cutting web pages into blocks of text with the path of elements around each."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from zlib import crc32

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol optgroup option p pre section select "
    "summary table tbody td textarea tfoot th thead tr ul".split()
)
# The head holds only elements without text of the page, and its end tag may be left out.
VOID_TAGS = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# Elements whose content is skipped up to their end tag; without one, only the tag is.
EMBEDDED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "template", "svg", "object")}
# An opening tag of these ends an open one of the same kind, as its end tag may be left out.
ALONE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol table div section article aside nav header footer main form select dl".split())
# Quotes hold a value only right after the sign of equality.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|iframe|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
FEATURES = 2048


@lru_cache(maxsize=100_000)
def _names(attributes: str) -> tuple[str, ...]:
    """Words in an element's class, id and role."""
    found = " ".join(x for parts in NAMES.findall(attributes) for x in parts)
    return tuple(dict.fromkeys(x.lower() for x in NAME_PARTS.findall(found)))


@lru_cache(maxsize=100_000)
def _features(found: tuple[str, ...], innermost: str) -> list[int]:
    """Numbers of what a block's path holds: each tag, each name, and the innermost tag."""
    return [crc32(x.encode()) % FEATURES for x in sorted({*found, innermost})]


class Path:
    """The open elements around a place in a page.

    What they hold is counted, so that neither a block nor a tag takes longer
    where thousands of elements were never closed.
    """

    def __init__(self) -> None:
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.tags: Counter[str] = Counter()
        self.held: dict[str, int] = {}
        self.shown: list[str] = []  # tags of the elements that tell something about a block
        self.scopes: list[Counter[str]] = [Counter()]

    @staticmethod
    def _marks(tag: str, names: tuple[str, ...]) -> tuple[str, ...]:
        return (f"<{tag}", *names) if tag in BLOCK_TAGS or names else ()

    def add(self, tag: str, names: tuple[str, ...]) -> None:
        self.open.append((tag, names))
        self.tags[tag] += 1
        marks = self._marks(tag, names)
        for mark in marks:
            self.held[mark] = self.held.get(mark, 0) + 1
        if marks:
            self.shown.append(tag)
        self.scopes[-1][tag] += 1
        if tag in SCOPES:
            self.scopes.append(Counter())

    def _end_last(self) -> str:
        tag, names = self.open.pop()
        self.tags[tag] -= 1
        marks = self._marks(tag, names)
        for mark in marks:
            self.held[mark] -= 1
            if not self.held[mark]:
                del self.held[mark]
        if marks:
            self.shown.pop()
        if tag in SCOPES:
            self.scopes.pop()
        self.scopes[-1][tag] -= 1
        return tag

    def end(self, tag: str) -> None:
        """End the innermost open element of a kind, and all within it."""
        if self.tags[tag]:
            while self._end_last() != tag:
                pass

    def make_room(self, tag: str) -> None:
        """End an open element that can't hold one of a kind."""
        others = ALONE.get(tag, ())
        if any(self.scopes[-1][other] for other in others):
            while self._end_last() not in others:
                pass

    def features(self) -> list[int]:
        return _features(tuple(self.held), f"in {self.shown[-1]}" if self.shown else "in")


def blocks(page: str | None) -> list[tuple[str, list[int], float]]:
    """(text, path features, share of text in links) of each block with text, in page order.

    Character references are decoded and white space becomes single spaces.
    Scripts, styles, titles, drawings and comments hold no text.
    """
    out: list[tuple[str, list[int], float]] = []
    path = Path()
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            out.append((text, path.features(), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if path.tags["a"] else 0

    done = 0
    page = page or ""
    unclosed: set[str] = set()
    while found := MARKUP.search(page, done):
        if found.start() > done:
            add(page[done : found.start()])
        done = found.end()
        tag = found[3] and found[3].lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in EMBEDDED and not found[2] and tag not in unclosed:
            if tag == "svg" and found[4].endswith("/"):
                continue
            if end := EMBEDDED[tag].search(page, done):
                done = end.end()
                continue
            unclosed.add(tag)
        if tag in BLOCK_TAGS:
            end_block()
        if found[2]:
            path.end(tag)
        elif tag not in VOID_TAGS:
            path.make_room(tag)
            path.add(tag, _names(found[4]) if found[4] else ())
    add(page[done:])
    end_block()
    return out
