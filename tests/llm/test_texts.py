"""Tokens, packing, surrogates, licences, toxicity and nearest vectors on small made-up rows."""

import random
import re
import time

import numpy as np
import pytest

from quarry.llm import byte_bpe, credentials, jobs, licences, neighbours, packing, surrogates, toxicity

TEXTS = [None, "", "  \n\t x", "It's 1234 o'clock, naïve 日本語!", "a" * 3000, "word " * 2500, "<|endoftext|>", "x\x1cy\x85z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "ids") for i, t in enumerate(TEXTS)] + [(None, "no id", 2, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length int, ids string")


def test_byte_tokens_equal_the_public_library(docs):
    import tiktoken

    content = jobs.tokenizer_file(jobs.BYTE_RANKS)
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, content), content).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == known.encode_ordinary(r.text) and bytes(r.decoded) == r.text.encode()
    assert byte_bpe.encode(docs.limit(0), content).count() == 0


def test_packing(docs):
    from tokenizers import Tokenizer

    content = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, content, capacity=100)
    rows = packing.pack(pieces, capacity=100).collect()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [100 * r.piece for r in own] and all(r.length == 100 for r in own[:-1])
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 100
    assert packing.pack(pieces.limit(0)).count() == 0


def test_each_piece_takes_the_tightest_open_sequence():
    draw, room = random.Random(1), []
    sequences = packing.OpenSequences(50)
    for length in sorted((draw.randint(1, 50) for _ in range(2000)), reverse=True):
        fits = [r for r in room if r >= length]
        sequence, offset = sequences.place(length)
        if not fits:
            room.append(50)
        assert room[sequence] == (min(fits) if fits else 50) and offset == 50 - room[sequence]
        room[sequence] -= length


# Personal data made up for the test.
PERSONAL = [
    "Mail Ann.Lee@mail3.example.com or ann.lee@mail3.example.com, call +1 (052) 555-0934.",
    'Card 5927243074273351, 5927-2430-7427-3351; 58.40.156.104; token = "87e15d78b9d8ef29b6c10061e3551a60fa07e990"',
    "Mr. John Miller and Mrs Anna Miller saw г-жа Анна Иванова.",
]


def test_surrogates(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*PERSONAL, None, "", "Nothing 12 here"])], "doc_id int, text string, replaced string")
    done = surrogates.replace_personal_data(docs, b"key")
    rows = {r.doc_id: r for r in done.collect()}
    assert rows[3].text is None and rows[4].text == "" and rows[5].text == "Nothing 12 here"
    for i, text in enumerate(PERSONAL):
        assert all(r.original not in rows[i].text for r in rows[i].replaced)
        assert [c for c in text if not c.isalnum()] == [c for c in rows[i].text if not c.isalnum()]
    mails = [r.surrogate for r in rows[0].replaced if r.kind == "email"]
    assert mails[0].lower() == mails[1] and mails[0] != mails[1]
    names = {r.original: r.surrogate for r in rows[2].replaced}
    assert names["John"].lower() in surrogates.GIVEN_NAMES["latin male"]
    assert names["Anna"].lower() in surrogates.GIVEN_NAMES["latin female"]
    assert names["Анна"].lower() in surrogates.GIVEN_NAMES["cyrillic female"]
    assert surrogates.clashes(done).count() == 0


def test_surrogates_are_one_to_one():
    mapping = surrogates.Surrogates(b"key")
    for size in (1, 2, 7, 100, 1000):
        assert sorted(mapping.permute(i, size, "kind") for i in range(size)) == list(range(size))
    assert len({mapping.name(a + b + c, "male") for a in "BCD" for b in "aeiou" for c in "bcdfg"}) == 75


def test_no_address_survives():
    mapping, draw = surrogates.Surrogates(b"key"), random.Random(4)
    # Addresses made up for the test, from every first number.
    old = [f"{first}.{draw.randrange(256)}.{draw.randrange(256)}.{last}" for first in range(256) for last in (0, 7, 255)]
    text, found = mapping.apply(" , ".join(old))
    new = text.split(" , ")
    assert [f[1] for f in found] == old and [f[2] for f in found] == new
    assert not set(old) & set(new) and len(set(new)) == len(old)
    host = lambda address: 0 < int(address.split(".")[0]) < 224
    assert [host(a) for a in old] == [host(a) for a in new]


def test_names_are_replaced_wherever_the_text_has_them():
    # People made up for the test.
    text = (
        "SMITH wrote. Mr John Smith and Mrs Jones came; Smith's son John saw Jones and Mr O'Brien. The smith left, O'Brien too. "
        "Smithson stayed. Mail Smith@mail.example.com, token = aSmith-99Jones"
    )
    mapping = surrogates.Surrogates(b"key")
    new, found = mapping.apply(text)
    names = [f for f in found if f[0].endswith("name")]
    assert [f[1] for f in names] == ["SMITH", "John", "Smith", "Jones", "Smith", "John", "Jones", "O'Brien", "O'Brien"]
    assert len({(old.lower(), surrogate.lower()) for _, old, surrogate in names}) == 4
    assert not any(old in new.replace("Smithson", "") for _, old, _ in found)
    assert "The smith left" in new and "Smithson stayed" in new
    assert mapping.replace("email", "Smith@mail.example.com") in new and mapping.replace("secret", "aSmith-99Jones") in new


def test_long_values_and_names(spark):
    # Values made up for the test.
    mapping = surrogates.Surrogates(b"key")
    word = "abcdefghij" * 100_000
    assert mapping.apply(f"x@ {word} @ 7")[0] == f"x@ {word} @ 7"
    secret = "Zz9_" * 50_000
    new, found = mapping.apply(f"token = {secret}, {word}@mail.example.com")
    assert [f[0] for f in found] == ["secret", "email"] and secret[:400] not in new and word[:400] not in new
    assert len(new) == len(secret) + len(word) + 27
    assert mapping.letters("ab" * 300, "k") != mapping.letters("ab" * 299 + "ba", "k")
    text, found = mapping.apply("Mr Juan Carlos Maria Perez Lopez went home.")
    assert [f[1] for f in found] == ["Juan", "Carlos", "Maria", "Perez", "Lopez"] and text.endswith(" went home.")


def test_values_found_like_one_expression():
    one = re.compile(r"(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)|" + surrogates.NUMBERED.pattern, re.IGNORECASE)
    draw = random.Random(8)
    parts = ["a", "b.c", "@", "@", ".", "x-1", "%", " ", "token=", "secret: ", "12345678", "10.2.3.4", "4111 1111 1111 1111", "+1 (052) 555-0934", "123-45-6789", ".com"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert list(surrogates.numbered_values(text)) == [(*m.span(m.lastgroup), m.lastgroup) for m in one.finditer(text)], text


def test_licences(spark):
    texts = [
        (1, "Released under the MIT License."), (2, None), (3, "GNU Lesser General Public License, version 2.1"),
        (4, "the mit license THE  MIT, license"), (5, "Apache License, Version 2.0; CC-BY-NC 4.0"), (6, "submit the licenses"),
    ]
    got = {r.doc_id: r.licence for r in licences.scan(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert got[1].labels == ["mit"] and (got[1].n_base, got[1].first_word, got[1].last_word) == (1, 2, 2)
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels) == (0, 0, None, [])
    assert got[3].labels == ["lgpl-2.1"] and got[3].n_base == 0
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].last_word) == (6, 2, 0, 3)
    assert got[5].base_labels == ["apache-2", "cc-by-nc"]
    assert got[6].labels == [] and got[6].score == 0


def test_licences_of_a_text_full_of_them(spark):
    count = 5_000
    docs = spark.createDataFrame([("the MIT license, GNU Lesser General Public License; " * count,)], "text string")
    begun = time.monotonic()
    found = licences.scan(docs).first().licence
    # Seconds, unless the text is searched again for every match.
    assert time.monotonic() - begun < 120
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (8 * count, count, 0, 8 * count - 8)
    assert found.labels == ["lgpl", "mit"] and len(found.matches) == 2 * count
    line = len("the mit license gnu lesser general public license ")
    assert {m.end - m.start for m in found.matches if m.label == "lgpl"} == {len("gnu lesser general public license")}
    assert sorted(m.start for m in found.matches if m.label == "lgpl") == [1 + line * i + len("the mit license ") for i in range(count)]


def _examples(pattern):
    """All texts that a rule's expression stands for, with gaps as short as they can be."""
    pattern = re.sub(r"\.\{(\d+),\d+\}\?", lambda gap: "x" * int(gap[1]), pattern.replace(r"[12]\d{3}", "2020"))
    part = re.search(r"\(([^()]*)\)(\??)|\[(\w+)\]|([\w ])\?", pattern)
    if not part:
        return [" ".join(pattern.split())]
    options = part[1].split("|") + [""] * bool(part[2]) if part[1] is not None else part[3] or [part[4], ""]
    return [text for option in options for text in _examples(pattern[: part.start()] + option + pattern[part.end() :])]


def test_every_licence_match_holds_its_keyword():
    for _, _, keyword, patterns in licences.RULES:
        for pattern in patterns:
            assert all(keyword in f" {text} " for text in _examples(pattern)), pattern


def test_every_licence_expression_is_found(spark):
    expressions = [(label, pattern) for label, _, _, patterns in licences.RULES for pattern in patterns]
    texts = {}
    for _, pattern in expressions:
        examples = _examples(pattern)
        for text in (examples[0], min(examples, key=len)):
            # The first expression that covers the whole text gives the label.
            texts[text] = next(label for label, other in expressions if re.fullmatch(other, text))
    texts |= {
        "Apache 2.0": "apache-2", "BSD 3-Clause": "bsd-3-clause", "MPL 2.0": "mpl-2", "WTFPL": "wtfpl", "Creative Commons Attribution 4.0": "cc-by",
        "proprietary and confidential": "proprietary", "MIT-0 License": "mit-0", "PSF License": "python-2", "ASL 2.0": "apache-2", "ODbL 1.0": "odbl-1",
        "Creative Commons Attribution-Non-Commercial-NoDerivs": "cc-by-nc-nd",
    }
    found = licences.scan(spark.createDataFrame(list(texts.items()), "text string, label string")).select("text", "label", "licence.labels").collect()
    assert [r for r in found if r.label not in r.labels] == []


def test_toxicity_of_held_out_texts(spark):
    # Made-up words; "zark" and "vlim" stand for insults.
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdeimnorst") for _ in range(draw.randint(2, 7))) for _ in range(400)]

    def text(toxic):
        parts = [draw.choice(words) for _ in range(draw.randint(10, 300))]
        for _ in range(3 * toxic):
            parts.insert(draw.randrange(len(parts)), draw.choice(["zark", "vlim"]))
        return " ".join(parts)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(3, None)], "doc_id bigint, toxic int").where("toxic is not null")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert np.mean([(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[400:]]) > 0.95


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table.where("vec_id % 100 = 0"), table, 20).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 100):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 30 * 20
    assert neighbours.nearest(table.limit(0), table, 20).count() == 0


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 3)], ids=["unit", "varying"])
def test_recall_over_a_full_block_of_vectors(lengths):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((neighbours.BLOCK_VECTORS, 64))
    vectors *= (draw.uniform(*lengths, len(vectors)) / np.linalg.norm(vectors, axis=1))[:, None]
    queries = vectors[::41]
    found = neighbours.LengthForests(vectors).candidates(queries, neighbours.CANDIDATES)
    hits = [len(set(at) & set(np.argsort(-(vectors @ query))[:20])) for query, at in zip(queries, found)]
    assert np.mean(hits) >= 0.92 * 20


def test_credentials_learn_from_an_even_sample_of_each_kind(spark):
    span = lambda kind, n: (kind, 0, 1, "0" * (1 + n % 9), n)
    rows = [([span("hex", i % 7)], [span("ordinary", i)]) for i in range(5000)]
    found = spark.createDataFrame(rows, f"__known array<{credentials.SPAN}>, __others array<{credentials.SPAN}>")
    sample = credentials.examples(found)
    assert {k: len(v) for k, v in sample.items()} == {"hex": 7, "ordinary": credentials.LEARNED_STRINGS}
    assert sample["ordinary"] == ["0" * (1 + i % 9) for i in range(credentials.LEARNED_STRINGS)]
