"""Finding credentials in texts: by known patterns, and by formats learned from what these find.

Patterns find values assigned to a password, secret, token or key, access keys,
and long hexadecimal strings. Their matches are labelled examples: for each kind
an automaton (``formats``) is inferred from them, and one more from all other
long strings. Each of these other strings is then scored; one that is much
likelier under the automaton of a credential than under that of ordinary strings
is reported too, as kind ``format``.

Formats are strings of character classes, and equal values are told by a hash,
so no table that is written on the way holds a credential. A null text has none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_fields
from quarry.llm.formats import Automaton
from quarry.llm.tables import stored

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 8
# Every access key and long hexadecimal string lies in a string of these characters.
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "format"]
ORDINARY = "ordinary"

# One symbol per class of characters; the marks + / _ . = - stand for themselves.
CLASSES = str.maketrans(
    {c: symbol for symbol, chars in {"0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}
)
SYMBOLS = 11

# Each automaton learns from the formats of at most this many different strings of at most this length.
LEARNED_STRINGS = 2000
LEARNED_CHARS = 200
# A string counts as a credential if its format is this much likelier (natural logarithm) as one than as an ordinary string.
MARGIN = 7.0

SPAN = "struct<kind: string, start: bigint, end: bigint, format: string, hash: bigint>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


def known_spans(text: str) -> list[Span]:
    """Matches of the patterns, in order; positions count characters."""
    found = [Span("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    for string in STRING.finditer(text):
        for kind, pattern in (("access", ACCESS_KEY), ("hex", HEXADECIMAL)):
            found += [Span(kind, *m.span(), m[0]) for m in pattern.finditer(text, *string.span())]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def other_strings(text: str, known: list[Span]) -> Iterator[Span]:
    """Long strings that no known span touches."""
    at, reached = 0, 0
    for string in STRING.finditer(text):
        start, end = string.span()
        while at < len(known) and known[at].start < end:
            reached = max(reached, known[at].end)
            at += 1
        if reached <= start:
            yield Span(ORDINARY, start, end, string[0])


def _described(span: Span) -> dict:
    digest = hashlib.blake2b(span.value.encode(), digest_size=8).digest()
    return {
        "kind": span.kind, "start": span.start, "end": span.end,
        "format": span.value.translate(CLASSES), "hash": int.from_bytes(digest, "little", signed=True),
    }


def _search(text: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("format", pa.string()), ("hash", pa.int64())])
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            known = [known_spans(t or "") for t in batch.column(at).to_pylist()]
            others = [list(other_strings(t or "", k)) for t, k in zip(batch.column(at).to_pylist(), known)]
            kept = [(f, c) for i, (f, c) in enumerate(zip(batch.schema.names, batch.columns)) if i != at]
            spans = [pa.array([[_described(s) for s in row] for row in rows], pa.list_(span)) for rows in (known, others)]
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + spans, [f for f, _ in kept] + ["__known", "__others"])

    return search


def examples(found: DataFrame) -> dict[str, list[str]]:
    """Formats per kind, an even sample of its different strings: those with the smallest hashes.

    Each task passes on its own smallest ones only, so no task sorts all strings of a kind.
    """
    spans = found.select(F.explode(F.concat("__known", "__others")).alias("s")).select("s.kind", "s.format", "s.hash")
    different = spans.where(F.length("format") <= LEARNED_CHARS).dropDuplicates(["kind", "hash"])
    samples = {}
    for kind in [*KINDS[:-1], ORDINARY]:
        rows = different.where(F.col("kind") == kind).orderBy("hash").select("format").limit(LEARNED_STRINGS).collect()
        if rows:
            samples[kind] = [row["format"] for row in rows]
    return samples


def learn(found: DataFrame) -> dict[str, Automaton]:
    """One automaton per kind that has examples, and always one for ordinary strings."""
    return {kind: Automaton(strings, SYMBOLS) for kind, strings in ({ORDINARY: []} | examples(found)).items()}


def odds(automata: dict[str, Automaton], string: str) -> float:
    """How much likelier the format is for the best matching kind of credential than for ordinary strings."""
    ordinary = automata[ORDINARY].log_likelihood(string)
    return max((a.log_likelihood(string) - ordinary for kind, a in automata.items() if kind != ORDINARY), default=-float("inf"))


def _judge(automata: dict[str, Automaton]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_odds = lru_cache(maxsize=10_000)(lambda string: odds(automata, string))
        # Long strings are not kept: ten thousand of them could fill the memory.
        score = lambda string: known_odds(string) if len(string) <= LEARNED_CHARS else odds(automata, string)
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            known, others = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("__known", "__others"))
            rows = []
            for base, strings in zip(known, others):
                more = [s | {"kind": "format"} for s in strings if score(s["format"]) >= MARGIN]
                spans = sorted(base + more, key=lambda s: (s["start"], KINDS.index(s["kind"])))
                rows.append([{k: s[k] for k in ("kind", "start", "end")} for s in spans])
            names = [n for n in batch.schema.names if n not in ("__known", "__others")]
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, pa.list_(span))], [*names, "credentials"])

    return judge


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``credentials``, the (kind, start, end) of each one found, in place of the text.

    A column named ``credentials`` is replaced; all others stay.
    """
    docs = docs.drop("credentials")
    rest = docs.drop(text).schema
    found = stored(docs.mapInArrow(_search(text), with_fields(rest, f"__known array<{SPAN}>, __others array<{SPAN}>")))
    return found.mapInArrow(_judge(learn(found)), with_fields(rest, "credentials array<struct<kind: string, start: bigint, end: bigint>>"))
