"""Personal data in texts: by fixed patterns, and by a tagger that reads the context.

Patterns find e-mail and IP addresses, payment cards with a right check digit and
international phone numbers. A conditional random field, trained on a small
labelled table, adds what only its context gives away: numbers written without
prefix, spelt-out addresses, names after a title, passwords and access tokens.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.labelled_contacts import labelled_contacts
from huarache.llm.tagging import BREAK, Tagger

PIECE_CHARS = 1 << 20
MOST_EXAMPLES = 5_000
# Longer runs of tagged words are lists or repetitions.
MOST_TAGGED_CHARS = 64

# Each pattern takes a whole run of characters, also where the rest does not
# follow, so that no run is read twice; only matches with the rest count.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}
# What a text must hold for its pattern to be worth a try.
_SIGNS = {"email": re.compile("@"), "ip": re.compile(r"[0-9]\.[0-9]"), "card": re.compile("[0-9]"), "phone": re.compile(r"\+[0-9]")}

_SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def with_personal_data(docs: DataFrame, examples: Sequence[tuple[str, Sequence[tuple[str, int, int]]]] | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; a span has ``kind``, ``start``, ``end`` and ``by_pattern``.

    Positions count code points of the whole text, the end is exclusive. Spans are in
    order of kind (those of ``PATTERNS`` first), then of start; a null or empty text
    has none. Spans that only the tagger finds never overlap one found by a pattern.
    ``examples`` are texts with ``(kind, start, end)`` spans to train it on, at most
    ``MOST_EXAMPLES``. Long texts are tagged in pieces cut at white space, so
    memory stays level. Repeated rows are returned as often as given.
    """
    if examples is not None and len(examples) > MOST_EXAMPLES:
        raise ValueError(f"more than {MOST_EXAMPLES} examples")
    tagger = _standard_tagger() if examples is None else Tagger(examples)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b, "by_pattern": p} for k, a, b, p in found]
                for found in _found([text or "" for text in batch["text"].to_pylist()], tagger)
            ]
            yield pa.record_batch([batch["doc_id"], pa.array(spans, _ARROW_SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, spans {_SPANS}")


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The valid matches of all patterns; a match that is not valid is passed over whole."""
    found = []
    for kind, pattern in PATTERNS.items():
        if _SIGNS[kind].search(text):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m["rest"] and _valid(kind, m[0])]
    return found


def _valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") for part in match.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    # Every second digit from the right counts twice, its own digits added up.
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


@cache
def _standard_tagger() -> Tagger:
    return Tagger(labelled_contacts())


def _found(texts: Sequence[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """The spans of each text, in order."""
    places = {kind: i for i, kind in enumerate([*PATTERNS, *sorted(set(tagger.kinds) - PATTERNS.keys())])}
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    tagged: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for row, span in _tagged(texts, tagger):
        tagged[row].append(span)
    for spans, more in zip(found, tagged):
        taken = sorted((start, end) for _, start, end, _ in spans) if more else []
        # The furthest end so far, as spans of different patterns may overlap.
        starts, ends = [start for start, _ in taken], []
        for _, end in taken:
            ends.append(max(end, ends[-1] if ends else 0))
        for kind, start, end in more:
            before = bisect_right(starts, end - 1)
            if not before or ends[before - 1] <= start:
                spans.append((kind, start, end, False))
        spans.sort(key=lambda span: (places[span[0]], span[1]))
    return found


def _tagged(texts: Sequence[str], tagger: Tagger) -> Iterator[tuple[int, tuple[str, int, int]]]:
    """What the tagger finds, with the number of the text; short texts are tagged together."""
    waiting, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + PIECE_CHARS
            if end < len(text):
                cut = max(text.rfind("\n", start, end), text.rfind(" ", start, end))
                end = cut + 1 if cut > start else end
            waiting.append((row, start, text[start:end]))
            size += len(waiting[-1][2])
            start = end
            if size >= PIECE_CHARS:
                yield from _tagged_together(waiting, tagger)
                waiting, size = [], 0
    yield from _tagged_together(waiting, tagger)


def _tagged_together(pieces: list[tuple[int, int, str]], tagger: Tagger) -> Iterator[tuple[int, tuple[str, int, int]]]:
    begins = [0]
    for _, _, piece in pieces:
        begins.append(begins[-1] + len(piece) + len(BREAK))
    for kind, start, end in tagger.spans(BREAK.join(piece for _, _, piece in pieces)):
        if end - start <= MOST_TAGGED_CHARS:
            which = bisect_right(begins, start) - 1
            row, offset, _ = pieces[which]
            yield row, (kind, start - begins[which] + offset, end - begins[which] + offset)
