"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Two finders work together. Patterns find what is written in the usual way. A character tagger adds what is written
differently, such as ``name (at) example.com`` or a phone number without its plus sign. It is trained on a sample of
the corpus: on what the patterns find there, and on the same data rewritten in such ways within the same texts. What it
adds must still pass the checks of its kind and never touches a span of the patterns.

Every digit, @ and (at) of every text is looked at; stretches without them hold none of these data.
Positions count characters (code points), and ends are exclusive. A null or empty text has no spans. Where spans of two
kinds start together, both are kept, in the order of KINDS. Repeated rows each get the same spans. The sample is chosen by
a hash of the windows, so it does not depend on the order of rows; without rows there is no tagger, and patterns work alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.char_tagger import WINDOW, CharTagger, codes

KINDS = ("email", "ip", "card", "phone")
#: Windows that the tagger is trained on at most, half of them around personal data.
SAMPLE = 3_000

Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"[(\[]at[)\]]"
_MARKS = rf"[0-9@]|{_AT}"
_MARK = re.compile(_MARKS)
_SPELLED_AT = re.compile(rf" ?{_AT} ?")
#: Other ways to write the data of a kind.
_REWRITTEN = {
    "email": (lambda v: v.replace("@", " (at) "), lambda v: v.replace("@", "[at]")),
    "ip": (lambda v: v.replace(".", "[.]"), lambda v: v.replace(".", " . ")),
    "card": (lambda v: _fours(v, "."), lambda v: _fours(v, "/")),
    "phone": (lambda v: v[1:], lambda v: "00" + v[1:], lambda v: re.sub("[ .-]", "/", v[1:])),
}
_EDGES = re.compile(r"^[^\w+(]+|[^\w)]+$")


def pattern_spans(text: str, any_card: bool = False) -> list[Span]:
    """What the patterns find, by start and then kind. Takes time in proportion to the text.

    With ``any_card``, card numbers need not have the right last digit. A tagger learns from these, since it cannot see that.
    """
    spans = _emails(text)
    for kind, pattern in _NUMBERS.items():
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if plausible(kind, m.group(), any_card)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _emails(text: str) -> list[Span]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return spans


def plausible(kind: str, value: str, any_card: bool = False) -> bool:
    """The checks that a value of a kind has to pass, however it is written."""
    if kind == "email":
        return re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", _SPELLED_AT.sub("@", value)) is not None
    if re.search(r"[^\W\d_]", value):
        return False
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip":
        parts = re.findall(r"[0-9]+", value)
        return len(parts) == 4 and all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or "0") <= 255 for x in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and (any_card or _luhn(digits))
    return 9 <= len(digits) <= 15


def _fours(value: str, between: str) -> str:
    """The digits of a value in groups of four."""
    digits = re.sub("[^0-9]", "", value)
    return between.join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def learned_spans(text: str, known: list[Span], tagger: CharTagger) -> list[Span]:
    """What the tagger adds to the spans already known."""
    free, found = np.ones(len(text) + 1, bool), []
    for start, end, _ in known:
        free[start:end] = False
    where = np.fromiter((m.start() for m in _MARK.finditer(text)), np.int64)
    for first, tags in tagger.tag(codes(text), where[free[where]]):
        starts = np.flatnonzero(tags % 2 == 1)
        for at in starts:
            end = at + 1
            while end < len(tags) and tags[end] == tags[at] + 1:
                end += 1
            a, b, kind = first + int(at), first + int(end), KINDS[tags[at] // 2]
            edge = _EDGES.match(text[a:b])
            a += edge.end() if edge else 0
            b = a + len(text[a:b].rstrip(" .,;:!?-(*%#$&|\n"))
            if free[a:b].all() and plausible(kind, text[a:b]):
                found.append((a, b, kind))
    return found


def train_tagger(documents: DataFrame, text: str = "text", sample: int = SAMPLE) -> CharTagger | None:
    """Fit a tagger to pattern spans in at most ``sample`` windows; None if there are no spans to learn from."""

    def windows(batches):
        for batch in batches:
            rows = [w for t in batch.column(0) for w in labelled_windows(t.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.string(), pa.binary(), pa.bool_()))], ["text", "tags", "any"])

    marked = documents.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike(_MARKS))
    labelled = marked.mapInArrow(windows, "text string, tags binary, any boolean")
    drawn = labelled.orderBy(F.xxhash64("text"), "text", "tags")
    rows = drawn.where("any").limit(sample // 2).union(drawn.where("not any").limit(sample // 2)).collect()  # as a union, only the chosen rows get here
    if not any(r["any"] for r in rows):
        return None
    tagger = CharTagger(1 + 2 * len(KINDS))
    tagger.fit(np.stack([codes(r.text) for r in rows]), np.stack([np.frombuffer(r.tags, np.uint8) for r in rows]).astype(np.int64))
    return tagger


def labelled_windows(text: str) -> list[tuple[str, bytes, bool]]:
    """Windows around the marks of a text with their tags; those with personal data also with one span rewritten."""
    spans, found = pattern_spans(text, any_card=True), []
    tags = np.zeros(len(text) + WINDOW, np.uint8)
    for start, end, kind in spans:
        _tag(tags, start, end, kind)
    padded = text + "\0" * WINDOW
    last, next_span = -WINDOW, 0
    for mark in _MARK.finditer(text):
        if mark.start() >= last + WINDOW:
            last = a = max(0, mark.start() - (7 * mark.start() + 11) % (WINDOW // 2))  # spans lie at many places of a window
            labels = tags[a : a + WINDOW]
            found.append((padded[a : a + WINDOW], labels.tobytes(), bool(labels.any())))
            while next_span < len(spans) and spans[next_span][0] < a:
                next_span += 1
            if next_span < len(spans) and spans[next_span][1] <= a + WINDOW:
                found += _rewritten(padded, tags, a, spans[next_span])
    return found


def _tag(tags: np.ndarray, start: int, end: int, kind: str) -> None:
    """Mark a span: odd tags begin one, even tags go on with it."""
    tags[start:end] = 2 + 2 * KINDS.index(kind)
    tags[start : min(start + 1, end)] -= 1


def _rewritten(text: str, tags: np.ndarray, first: int, span: Span) -> Iterator[tuple[str, bytes, bool]]:
    """The window from ``first`` on with a span written in each other way."""
    start, end, kind = span
    for way in _REWRITTEN[kind]:
        value = way(text[start:end])
        own = np.zeros(len(value), np.uint8)
        _tag(own, 0, len(value), kind)
        labels = np.concatenate([tags[first:start], own, tags[end : end + WINDOW]])[:WINDOW]
        yield (text[first:start] + value + text[end : end + WINDOW])[:WINDOW], labels.tobytes(), True


def span_finder(spark: SparkSession, tagger: CharTagger | None):
    """A column function: all spans of a text, each with whether it was ``learned``."""
    shared = spark.sparkContext.broadcast(tagger)

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            known, more = spans_of(text.as_py(), shared.value)
            learned = set(more)
            rows.append([{"kind": s[2], "start": s[0], "end": s[1], "learned": s in learned} for s in in_order(known + more)])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])))

    return F.arrow_udf(find, "array<struct<kind:string,start:int,end:int,learned:boolean>>")


def redactor(spark: SparkSession, tagger: CharTagger | None):
    """A column function: the text with every span replaced by its kind, such as <email>."""
    shared = spark.sparkContext.broadcast(tagger)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t.as_py(), shared.value) for t in texts], pa.string())

    return F.arrow_udf(redact, "string")


def redacted(text: str | None, tagger: CharTagger | None) -> str | None:
    known, more = spans_of(text, tagger)
    parts, end = [], 0
    for a, b, kind in in_order(known + more):
        if a >= end:
            parts += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join(parts) + text[end:] if parts else text


def spans_of(text: str | None, tagger: CharTagger | None) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns and those that the tagger adds."""
    if not text or not _MARK.search(text):
        return [], []
    known = pattern_spans(text)
    return known, learned_spans(text, known, tagger) if tagger else []
