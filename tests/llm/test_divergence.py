"""Distances between sources against a plain version over texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import divergence


def plain_audit(rows, min_docs=10, leading=10):
    docs = [tuple(v or "" for v in row) for row in rows]
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text))
    found = []
    for lang in {d[0] for d in docs}:
        own = [(source, terms(text)) for l, source, text in docs if l == lang]
        seen = Counter(t for _, words in own for t in set(words))
        kept = sorted(t for t, n in seen.items() if n >= min_docs)
        def shares(words):
            count = Counter(w for w in words if w in set(kept))
            size = sum(count.values()) + 2 * len(kept)
            return count, {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}
        _, whole = shares([w for _, words in own for w in words])
        groups = {s: shares([w for source, words in own if source == s for w in words]) for s in {s for s, _ in own}}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        order = lambda items: sorted(items, key=lambda i: (-i[1], i[0].encode()))
        for source, (count, p) in groups.items():
            pairs = [(other, sum(f(p[t], q[t]) for t in kept)) for other, (_, q) in groups.items() if other != source]
            found += [(lang, source, "pair", i, v, rank) for rank, (i, v) in enumerate(order(pairs), 1)]
            words = [(t, f(p[t], whole[t])) for t in kept if count[t] and p[t] > whole[t]]
            found += [(lang, source, "term", i, v, rank) for rank, (i, v) in enumerate(order(words)[:leading], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["Word", "word", "Éclair", "éclair", "über", "ÜBER", "zz", "a1b", "don't", "日本語", "x_y"] + [f"t{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows = []
    for i in range(500):
        some = words[: draw.choice([12, 60, len(words)])]
        text = draw.choice([" ", "\n", " - "]).join(draw.choice(some) for _ in range(draw.randint(0, 80)))
        rows.append((draw.choice(["en", "en", "en", "de", None, ""]), draw.choice([None, "", "s1", "s2", "Ö", "s10", f"s{i % 90}"]), text))
    # A language with few documents keeps no terms; one group has no text at all.
    return rows + [("xx", "s1", "few words"), ("xx", "s2", None), ("yy", "alone", "few"), ("en", "silent", None), rows[0], rows[0]]


def test_distances_equal_a_plain_version(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, part int, term string").repartition(4)
    assert sorted(map(tuple, divergence.audit(docs).collect())) == plain_audit(rows)


def test_many_terms_span_several_trees(spark):
    letters = "abcdefghijklmnopqrst"
    words = [a + b + c for a in letters for b in letters for c in letters[:15]]
    draw = random.Random(3)
    rows = [("en", f"s{i}", " ".join(draw.choices(words, k=3000) + words[i::2])) for i in range(4)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, divergence.audit(docs, min_docs=2).collect())) == plain_audit(rows, min_docs=2)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_terms_of_a_long_text():
    text = "Ab é" * 600_000
    assert [t.decode() for terms in divergence.terms_of(text) for t in terms] == re.findall("[a-zé]+", text.lower())


def test_shares_of_very_large_counts():
    count, size = 3 * 10**12, 7 * 10**13
    assert divergence.share(divergence.np.array([count]), divergence.np.array([size]))[0] == 1 + 10**9 * (count + 2) // size
