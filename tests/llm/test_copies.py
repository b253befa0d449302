"""Exact copies, near copies, repeated lines and repeated passages against plain versions over small texts."""

import hashlib
import random
import re
import tracemalloc

import pytest

import corpus_pipeline
from quarry.llm import exact_copies, near_copies, repeated_lines, repeated_passages

ODD = [(None, "null id"), (900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "two words"), (3, "same id")]


@pytest.fixture(scope="module")
def texts():
    """Documents made up for the test: random pieces with copies, changed copies and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdef") for _ in range(4)) for _ in range(300)]
    docs = []
    for i in range(120):
        if docs and draw.random() < 0.5:
            parts = draw.choice(docs)[1].split(" ")
            for _ in range(draw.choice([0, 0, 1, 2, 6])):
                parts[draw.randrange(len(parts))] = draw.choice(words)
        else:
            parts = [draw.choice(words) + draw.choice(["", "", "\n"]) for _ in range(draw.randint(5, 60))]
        docs.append((i, " ".join(parts)))
    return docs + ODD + [docs[7], docs[7]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns that share names with the operators' own ones.
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, node int").repartition(3)


def ids(rows):
    return sorted(rows, key=repr)


def test_exact_copies(spark, docs, texts, tmp_path):
    index = exact_copies.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    rows = exact_copies.digests(docs)
    index.add(rows.where("doc_id < 50"))
    index.add(rows)
    index.add(rows)
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts]
    assert index.table().count() == len(set(normal))
    expected = []
    for (i, _), t in zip(texts, normal):
        same = [j for (j, _), u in zip(texts, normal) if u == t]
        keep = min((j for j in same if j is not None), default=None)
        expected.append((i, hashlib.sha256(t.encode()).digest(), len(same), keep, i == keep))
    decided = exact_copies.decide(rows, index).select("doc_id", "digest", "group_size", "keep_id", "kept").collect()
    assert ids((r[0], bytes(r[1]), *r[2:]) for r in decided) == ids(expected)
    left = exact_copies.without_copies(docs, exact_copies.DigestIndex(spark, str(tmp_path / "other"), buckets=4))
    assert left.columns == docs.columns
    assert ids(r.doc_id for r in left.collect()) == ids({(x[0], x[1]): x[0] for x in expected if x[4]}.values())


def test_near_copies(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = lambda i: min((texts[j][0] for j in range(len(texts)) if group[j] == group[i] and texts[j][0] is not None), default=None)
    expected = [(texts[i][0], len(s), texts[i][0] if not s else lowest(i)) for i, s in enumerate(sets)]
    got = near_copies.near_copy_groups(docs).collect()
    assert ids((r.doc_id, r.n_shingles, r.component_id) for r in got) == ids(expected)


def test_training_documents_are_near_copies_by_runs_of_five_words(spark):
    # One changed word in the middle of 44 breaks four of 41 runs of four words, and five of 40 runs of five.
    words = [f"w{i}" for i in range(44)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "new", *words[21:]]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    four = near_copies.without_near_copies(docs)
    assert [r.doc_id for r in four.collect()] == [1]
    assert ids(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 2]


def test_large_groups_meet_in_tiles(docs, monkeypatch):
    whole = near_copies.near_copy_groups(docs).collect()
    monkeypatch.setattr(near_copies, "TILE_DOCUMENTS", 2)
    assert ids(map(tuple, near_copies.near_copy_groups(docs).collect())) == ids(map(tuple, whole))


def test_repeated_lines(docs, texts):
    order = lambda i: (texts[i][0] is not None, texts[i][0] or 0)
    seen, expected = {}, {}
    lines = {i: t.split("\n") for i, (_, t) in enumerate(texts) if t is not None}
    for i in sorted(lines, key=order):
        for at in range(len(lines[i]) - 2):
            seen.setdefault(tuple(lines[i][at : at + 3]), (texts[i], at))
    for i, own in lines.items():
        starts = [at for at in range(len(own) - 2) if seen[tuple(own[at : at + 3])] != (texts[i], at)]
        expected[i] = sorted({at + k for at in starts for k in range(3)})
    assert any(expected.values())
    rest = lambda i: None if i not in lines else "\n".join(x for at, x in enumerate(lines[i]) if at not in expected[i])
    wanted = [(d, len(lines.get(i, [])), tuple(expected.get(i, [])), rest(i)) for i, (d, _) in enumerate(texts)]
    got = repeated_lines.without_repeated_runs(docs).collect()
    assert ids((r.doc_id, r.n_lines, tuple(r.removed), r.text) for r in got) == ids(wanted)


def test_long_runs_of_one_or_two_lines(spark):
    # Lines made up for the test.
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    whole, half, other = line("a", 50), line("b", 25), line("c", 25)
    texts = [whole, f"x\n{half}\n{other}", whole, f"{half}\n{other}\ny\nz", f"{half}\nshort", line("a", 49), f"{half}\nshort", f"{whole}\n{half}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r.removed for r in repeated_lines.without_repeated_runs(docs).collect()}
    assert got == {0: [], 1: [], 2: [0], 3: [0, 1], 4: [], 5: [], 6: [], 7: [0]}


def test_lines_that_differ_by_a_pattern_stay(spark):
    # Texts made up for the test: swapping two letters in this order leaves many running sums as they were.
    swaps = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = ("".join(letters[s] for s in swaps) for letters in ("ab", "ba"))
    texts = ["\n".join([line, "x", "y"]) for line in (one, other, one)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.removed for r in repeated_lines.without_repeated_runs(docs).collect()}
    assert got == {0: [], 1: [], 2: [0, 1, 2], 3: []}
    assert repeated_lines.without_repeated_runs(docs, run_lines=1).where("text IS NULL AND n_lines = 0 AND removed = array()").count() == 1


@pytest.mark.parametrize("tile", [4096, 8])
def test_repeated_passages(docs, texts, monkeypatch, tile):
    monkeypatch.setattr(repeated_passages, "TILE_CONTEXTS", tile)
    length, data = 40, [(t or "").encode() for _, t in texts]
    seen = {}
    for t in data:
        for at in range(len(t) - length + 1):
            seen[t[at : at + length]] = seen.get(t[at : at + length], 0) + 1
    expected = []
    for (i, _), t in zip(texts, data):
        gone = {p for at in range(len(t) - length + 1) if seen[t[at : at + length]] > 1 for p in range(at, at + length)}
        spans = sum(p - 1 not in gone for p in gone)
        expected.append((i, len(t), spans, bytes(c for p, c in enumerate(t) if p not in gone)))
    got = repeated_passages.cut_repeats(docs, length).collect()
    assert ids((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got) == ids(expected)


def test_maximal_repeats_report_every_occurrence():
    found = {(n, tuple(sorted(at))) for n, at in repeated_passages.maximal_repeats([b"xabcdy", b"zabcdw", b"qabcde"], 3)}
    assert (4, (1, 7, 13)) in found


def test_memory_of_a_very_common_passage():
    # Texts made up for the test: one passage between letters drawn at random.
    draw = random.Random(5)
    letters = lambda n: bytes(draw.choices(range(97, 123), k=n))
    passage = letters(450)
    texts = [letters(75) + passage + letters(75) for _ in range(8000)]
    tracemalloc.start()
    try:
        most = max(len(at) for _, at in repeated_passages.maximal_repeats(texts, 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most == 8000
    assert peak < 20 * sum(map(len, texts))


def test_very_many_repeated_lines(spark):
    lines = "\n".join(f"line {i % 1000}" for i in range(200_000))
    docs = spark.createDataFrame([(1, lines), (2, lines), (3, "x\n" + lines + "\ny")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeated_lines.without_repeated_runs(docs).collect()}
    assert [len(got[i].removed) for i in (1, 2, 3)] == [199_000, 200_000, 200_000] and got[3].text == "x\ny" and got[2].text == ""


def test_an_index_keeps_its_number_of_buckets(spark, docs, tmp_path):
    folder = str(tmp_path / "index")
    exact_copies.DigestIndex(spark, folder, expected=3 * exact_copies.BUCKET_DIGESTS * exact_copies.DIGEST_BUCKETS).add(exact_copies.digests(docs))
    assert exact_copies.DigestIndex(spark, folder).buckets == 3 * exact_copies.DIGEST_BUCKETS


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert exact_copies.without_copies(none, exact_copies.DigestIndex(spark, str(tmp_path / "i"), 2)).count() == 0
    assert near_copies.near_copy_groups(none).count() == 0
    assert repeated_lines.without_repeated_runs(none).count() == 0
    assert repeated_passages.cut_repeats(none).count() == 0
