"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found as they stand. Disguised ones are found after
transducers have rewritten the text: lookalike letters and digits become plain
ones, spelled digits become digits, and bracketed or spelled "at" and "dot"
become signs. Each rewrite remembers where its characters came from, so a find
in the rewritten text maps back to exact places in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("plain", T.BooleanType()))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A digit run is tried from its first digit only; a match always ends a run.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other alphabets and full-width signs that look like plain ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwhABEKMHOPCTXIJSaovpABEZHIKMNOPTYX", strict=True))
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "­​‌‍⁠﻿"
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
_DIGIT = "|".join(DIGITS)
STRANGE = re.compile("[" + INVISIBLE + "".join(map(re.escape, LOOKALIKES)) + "]")
PUNCTUATION = re.compile(r"[,.;:!?()\"'-]")
SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:[\s,-]+(?:{_DIGIT}|dot|[0-9]+))+\b", re.I)
SPELLED_PART = re.compile(rf"({_DIGIT})|(dot)|([\s,-]+)", re.I)
# White space before a bracket is tried from its beginning only.
BLANK = r"(?:(?<!\s)\s++)?"
AT = BLANK + r"[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*"
DOT = BLANK + r"[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*"
BRACKET = re.compile(r"[\[({<]\s*(?:at|dot|[@.])\s*[\])}>]", re.I)
BRACKETED = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.I)
# Parts of addresses joined by signs in any form. Runs are taken whole, so that long ones are read once.
JOINT = rf"(?: at | dot |[@.]|{AT}|{DOT})"
ADDRESS = re.compile(rf"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]++(?:{JOINT}[A-Za-z0-9_%+-]++)++", re.I)
JOINTS = re.compile(rf"(?P<at> at |@|{AT})|(?: dot |\.|{DOT})", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers written plainly, by kind, then start."""
    spans = [("email", *span) for span in _emails(text)]
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            spans.append(("phone", *found.span()))
    return spans


class Rewritten:
    """A text after rewrites, with the source position of every piece."""

    def __init__(self, text: str):
        self.text, self.edits = text, []

    def apply(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace the ordered, disjoint (start, end, new) parts of the current text."""
        if not edits:
            return
        parts, moved, done, length = [], [], 0, 0
        for start, end, new in edits:
            parts += [self.text[done:start], new]
            length += start - done
            moved.append((length, length + len(new), *self.source(start, end)))
            length, done = length + len(new), end
        parts.append(self.text[done:])
        # Earlier edits move by the difference in length of the new ones before them.
        starts = [e[0] for e in edits]
        shift = [0]
        for start, end, new in edits:
            shift.append(shift[-1] + len(new) - (end - start))
        kept = []
        for a, b, s, e in self.edits:
            i = bisect_right(starts, a)
            if not (i and edits[i - 1][1] > a):
                kept.append((a + shift[i], b + shift[i], s, e))
        self.text, self.edits = "".join(parts), sorted(kept + moved)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of the current text."""
        return self._place(start, False), self._place(end, True)

    def _place(self, at: int, closing: bool) -> int:
        # The last edit that begins before a closing edge, or at or before an opening one.
        i = bisect_right(self.edits, (at, -1) if closing else (at, float("inf"))) - 1
        if i < 0:
            return at
        a, b, s, e = self.edits[i]
        if at >= b and not (a == b == at and not closing):
            return e + at - b
        return e if closing else s


def _spoken_signs(text: str) -> list[tuple[int, int, str]]:
    """Edits of the spoken signs in addresses, whatever form the other signs have.

    A spoken "at" needs a disguised dot after it: "look at example.com" is no address.
    """
    edits = set()
    for run in ADDRESS.finditer(text):
        joints = list(JOINTS.finditer(text, *run.span()))
        signs = [i for i, m in enumerate(joints) if m["at"]]
        for before, at, after in zip([-1, *signs], signs, [*signs[1:], len(joints)]):
            domain = joints[at + 1 : after]
            if domain and (joints[at][0].lower() != " at " or any(m[0] != "." for m in domain)):
                edits |= {(*m.span(), "@" if m["at"] else ".") for m in joints[before + 1 : after] if m[0].lower() in (" at ", " dot ")}
    return sorted(edits)


def rewrite(text: str) -> Rewritten:
    """Undo disguises; ``edits`` is empty for texts without any."""
    out = Rewritten(text)
    if not text.isascii():
        out.apply([(m.start(), m.end(), LOOKALIKES.get(m[0], "")) for m in STRANGE.finditer(text)])
    lower = out.text.lower()
    if not DIGITS.keys().isdisjoint(PUNCTUATION.sub(" ", lower).split()):
        edits = []
        for run in SPELLED.finditer(out.text):
            for part in SPELLED_PART.finditer(out.text, *run.span()):
                edits.append((*part.span(), DIGITS[part[1].lower()] if part[1] else "." if part[2] else ""))
        out.apply(edits)
    bracketed = BRACKET.search(out.text)
    if " dot " in lower or (bracketed and " at " in lower):
        out.apply(_spoken_signs(out.text))
    if bracketed:
        out.apply([(m.start(), m.end(), "@" if m["at"] else ".") for m in BRACKETED.finditer(out.text)])
    return out


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) of all identifiers, by kind, then start.

    Disguised ones must hold a rewritten part and not overlap a plain one, but
    for e-mail addresses of which only a part is plain.
    """
    if not text:
        return []
    spans = [(*span, True) for span in plain_spans(text)]
    rewritten = rewrite(text)
    if rewritten.edits:
        plain = {k: [(s, e) for other, s, e, _ in spans if other == k] for k in KINDS}
        for kind, a, b in plain_spans(rewritten.text):
            i = bisect_right(rewritten.edits, (b, -1)) - 1
            if i < 0 or rewritten.edits[i][1] <= a:
                continue
            start, end = rewritten.source(a, b)
            # Spans of a kind are in order and apart from each other.
            near = {k: some[bisect_right(some, start, key=lambda x: x[1]) : bisect_left(some, end, key=lambda x: x[0])] for k, some in plain.items()}
            parts = near.pop(kind) if kind == "email" else []
            if not any(near.values()) and all(start <= s and e <= end and (s, e) != (start, end) for s, e in parts):
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def redact(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda x: (x[1], -x[2])):
        if end > done:
            parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
            done = end
    return text if not parts else "".join(parts) + text[done:]


@F.pandas_udf(SPANS)
def identifier_spans(texts: pd.Series) -> pd.Series:
    """Spans of identifiers in each text; none for NULL."""
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in find_spans(t)], na_action=None)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text without its identifiers; NULL stays NULL."""
    return texts.map(redact, na_action=None)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with identifiers in ``text`` replaced; ``n_chars``, if there, is brought up to date."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document of the ``documents`` table.

    The counts and the digest cover plainly written identifiers; ``spans``
    lists the disguised ones too, and ``n_disguised`` counts these.
    """
    found = read_table(spark, folder, "documents").select("doc_id", identifier_spans("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: ~s["plain"])).cast("long").alias("n_disguised"),
    )
