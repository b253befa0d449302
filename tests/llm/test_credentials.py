"""Credentials by pattern against a plain version, and by learned format on held-out ones. All credentials are made up."""

import random
import re
import string

import pytest

from quarry.llm import credentials, formats


def plain_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [span for *_, span in sorted(found)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    some = lambda chars, n: "".join(draw.choices(chars, k=n))
    key = lambda: "AKIA" + some(string.ascii_uppercase + string.digits, 16)
    code = lambda n=40: some("0123456789abcdef", n)
    word = lambda: some(string.ascii_lowercase, draw.randint(2, 24))
    rows = []
    for i in range(900):
        parts = [word() for _ in range(30)]
        parts += draw.choice([[], [], ["é" + code()], [f'Token = "{code()}"'], [key()], [f"api_key:{key()}"], ["secret=short"], [some(string.digits, 16)], ["password = token = " + code(12)]])
        parts += [f"{word()}@{word()}.example.com"] if i % 3 else []
        draw.shuffle(parts)
        rows.append((i, " ".join(parts)))
    # Upper-case codes match no pattern, only the learned format of assigned ones.
    rows += [(1000 + i, f'ſecret {word()} TOKEN = "{code().upper()}"') for i in range(100)]
    rows += [(2000 + i, f"{word()} {code().upper()} {word()}") for i in range(50)]
    odd = [None, "", "AKIA", "token=", "a" * 400_000, "0" * 31, "0" * 32, "secret: secret: abcdefghij", "tokenapikey'  :  'x.y_z-12=", "passwd=" * 5]
    return rows + [(3000 + i, t) for i, t in enumerate(odd)] + [(3000, None), rows[3], rows[3]]


def test_known_spans_stay_and_held_out_formats_are_found(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, kind string, credentials int").repartition(3)
    found = credentials.find(docs)
    assert found.columns == ["doc_id", "kind", "credentials"]
    got = sorted((r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.credentials]) for r in found.collect())
    known = [(i, [s for s in spans if not s.startswith("format")]) for i, spans in got]
    assert known == sorted((i, plain_spans(t or "")) for i, t in rows)
    more = {i: [s for s in spans if s.startswith("format")] for i, spans in got}
    assert sum(len(more[2000 + i]) == 1 for i in range(50)) >= 48
    assert sum(len(spans) for i, spans in more.items() if i < 2000) <= 5


def test_no_documents_and_no_examples(spark):
    schema = "doc_id bigint, text string"
    assert credentials.find(spark.createDataFrame([], schema)).collect() == []
    plain = spark.createDataFrame([(1, "extraordinarilylongwords only"), (2, None)], schema)
    assert [r.credentials for r in credentials.find(plain).collect()] == [[], []]
    # Nothing is short enough to learn from.
    long = spark.createDataFrame([(1, "aB3/" * 100_000)], schema)
    assert [r.credentials for r in credentials.find(long).collect()] == [[]]


def test_merging_states_recovers_a_loop():
    draw = random.Random(1)
    strings = ["x" + "ab" * draw.randint(1, 30) for _ in range(500)]
    automaton = formats.Automaton(strings, 3)
    assert len(automaton.steps) <= 6
    assert automaton.log_likelihood("x" + "ab" * 50) > automaton.log_likelihood("x" + "ba" * 3)
