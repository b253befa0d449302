"""Personal data replaced by keyed surrogates of the same kind, format, script and gender.

Each value is rewritten by a permutation that depends on a secret key: digits
become digits, vowels vowels, consonants consonants of the same alphabet, and a
given name the next one in a keyed order of names of its gender and script. So a
surrogate looks like the original, the same value gets the same surrogate in
every document and in any letter case, and different values never share one. A
result that falls outside its kind, or into another kind's values, is permuted
on until it is back, which keeps the mapping one to one. No table of values is
kept, and nothing is shuffled. ``clashes`` checks the result over a corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_fields

# Given names by script and gender.
GIVEN_NAMES = {
    "latin male": "adam albert andrew anton arthur ben carl carlos charles daniel david diego edward eric felix frank fred george hans henry hugo jack james jan jean john jorge jose juan karl kevin leo louis luis mark martin max michael miguel nicolas oliver oscar pablo paul pedro peter philip pierre richard robert samuel simon stefan steven thomas victor walter william".split(),
    "latin female": "ada alice amelia andrea anna barbara beatrice camille carla carmen caroline charlotte clara diana elena elizabeth ella emily emma eva florence grace greta hannah helen ines isabel jane jennifer julia karen kate laura lena linda lucia lucy margaret maria marie marta mary nina nora olga olivia patricia paula petra rosa ruth sandra sara sofia sophie susan teresa ursula vera victoria".split(),
    "cyrillic male": "александр алексей андрей антон борис виктор владимир дмитрий иван игорь кирилл максим михаил николай олег павел пётр роман сергей юрий".split(),
    "cyrillic female": "александра алина анна валентина вера галина дарья екатерина елена ирина ксения людмила мария надежда наталья ольга полина светлана татьяна юлия".split(),
}

# Titles before a name, and the gender that they tell.
TITLES = {
    "male": "Mr Sir Herr Herrn Señor Monsieur господин г-н".split(),
    "female": "Mrs Ms Miss Madam Frau Señora Señorita Madame Mme госпожа г-жа".split(),
}

# Letters that stand for each other.
LETTER_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóú", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]

_CLASS_OF = {letter: letters for letters in LETTER_CLASSES for letter in letters}
_GENDER = {title.lower(): gender for gender, titles in TITLES.items() for title in titles}

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# An address is found from its @: what stands before is looked at once, however long.
MAILBOX_REVERSED = re.compile(r"[\w.%+-]+")
MAIL_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
NUMBERED = re.compile(
    r"(?:\b(?:token|secret|password|passwd|api[ _-]?key|access[ _-]?key)\b[\"']?\s*[:=]\s*[\"']?)(?P<secret>[A-Za-z0-9_/+-]{8,})"
    rf"|(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?![\w]|\.[0-9])"
    r"|(?<![\w.])(?P<account>(?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?))(?!\w)"
    r"|(?<![\w.-])(?P<card>(?:[0-9][ -]?){12,18}[0-9])(?![\w-])"
    r"|(?<![\w.-])(?P<phone>(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-][0-9]{3,4})(?![\w-])"
    r"|(?<![\w.-])(?P<id>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    re.IGNORECASE,
)
TITLE = re.compile(rf"\b({'|'.join(t for titles in TITLES.values() for t in titles)})\b\.?[ ](?=[^\W\d_])")
NAME = re.compile(r"(?:[^\W\d_]['’])?[^\W\d_]+(?:-[^\W\d_]+)*")


# Longer values are mapped piece by piece.
PIECE_CHARS = 256


def numbered_values(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of e-mail addresses, secrets and numbers, in order; of two that overlap, the one that starts first."""
    backwards, done = text[::-1] if "@" in text else "", 0
    other = NUMBERED.search(text)
    for domain in MAIL_DOMAIN.finditer(text):
        mailbox = MAILBOX_REVERSED.match(backwards, len(text) - domain.start())
        first = domain.start() - len(mailbox[0]) if mailbox else domain.start()
        while other and other.start() < max(first, done):
            if other.start() >= done:
                yield *other.span(other.lastgroup), other.lastgroup
                done = other.end()
            other = NUMBERED.search(text, done)
        if max(first, done) < domain.start():
            yield max(first, done), domain.end(), "email"
            done = domain.end()
    while other:
        if other.start() >= done:
            yield *other.span(other.lastgroup), other.lastgroup
            done = other.end()
        other = NUMBERED.search(text, done)


class Surrogates:
    """The mapping for one secret key."""

    def __init__(self, secret: bytes):
        self.secret = secret
        self.replace = lru_cache(100_000)(self._replace)
        self.next_name = {}
        for kind, names in GIVEN_NAMES.items():
            ordered = sorted(names, key=lambda name: self._draw(kind, 0, name))
            self.next_name[kind] = dict(zip(ordered, ordered[1:] + ordered[:1]))

    def _draw(self, *parts) -> int:
        return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), key=self.secret[:64], digest_size=16).digest(), "big")

    def permute(self, value: int, size: int, kind: str) -> int:
        """One-to-one map of the numbers below ``size``: a Feistel network, walked until the result is in range."""
        side = isqrt(max(size - 1, 0)) + 1
        while True:
            left, right = divmod(value, side)
            for turn in range(6):
                left, right = right, (left + self._draw(kind, size, turn, right)) % side
            value = left * side + right
            if value < size:
                return value

    def letters(self, text: str, kind: str, classes: dict[str, str] = _CLASS_OF) -> str:
        """Each letter and digit replaced within its class; case and all other characters stay.

        A long text is mapped in pieces, each in a way that depends on those before it.
        """
        if len(text) > PIECE_CHARS:
            out = []
            for at in range(0, len(text), PIECE_CHARS):
                piece = text[at : at + PIECE_CHARS]
                out.append(self.letters(piece, kind, classes))
                kind = f"after {self._draw(kind, piece.lower())}"
            return "".join(out)
        low = [c.lower() if len(c.lower()) == 1 else c for c in text]
        value, size = 0, 1
        for c in low:
            if c in classes:
                value = value * len(classes[c]) + classes[c].index(c)
                size *= len(classes[c])
        shape = "".join(classes[c][0] if c in classes else c for c in low)
        value, out = self.permute(value, size, f"{kind} {shape}"), []
        for c, original in zip(reversed(low), reversed(text)):
            if c in classes:
                value, at = divmod(value, len(classes[c]))
                c = classes[c][at]
            out.append(c.upper() if original != original.lower() else c)
        return "".join(reversed(out))

    def digits(self, text: str, kind: str) -> str:
        """The digits of ``text`` replaced, whatever stands between them."""
        digits = re.sub("[^0-9]", "", text)
        new = iter(f"{self.permute(int(digits), 10 ** len(digits), f'{kind} {len(digits)}'):0{len(digits)}}")
        return re.sub("[0-9]", lambda _: next(new), text)

    def _replace(self, kind: str, value: str) -> str:
        if kind == "email":
            name, _, end = value.rpartition(".")
            return f"{self.letters(name, 'email')}.{end}"
        if kind == "ip":
            # Addresses that can belong to a host, 1.0.0.0 to 223.255.255.255, stay such addresses, and all others stay others.
            first, hosts, every = 1 << 24, 223 << 24, 1 << 32
            place = (int.from_bytes(bytes(map(int, value.split("."))), "big") - first) % every
            start, size = (0, hosts) if place < hosts else (hosts, every - hosts)
            return ".".join(map(str, ((self.permute(place - start, size, "ip") + start + first) % every).to_bytes(4, "big")))
        if kind == "secret":
            if re.fullmatch("[0-9a-fA-F]+", value):
                new = self.letters(value.lower(), "hex", dict.fromkeys("0123456789abcdef", "0123456789abcdef"))
                return new.upper() if value.isupper() else new
            while re.fullmatch("[0-9a-fA-F]+", value := self.letters(value, "secret")):
                pass
            return value
        if kind == "card":
            # The last digit's relation to the check sum stays, so valid numbers give valid ones.
            cut = max(m.start() for m in re.finditer("[0-9]", value))
            start = self.digits(value[:cut], kind)
            return f"{start}{(int(value[cut]) - _check(value[:cut]) + _check(start)) % 10}{value[cut + 1 :]}"
        if kind == "phone":
            country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", value)
            cut = country.end() if country else 0
            return value[:cut] + self.digits(value[cut:], kind)
        if kind == "account":
            return value[:2] + self.letters(value[2:], kind)
        return self.digits(value, kind)

    def name(self, word: str, gender: str) -> str:
        """A given name of the same gender and script, or a surname with other letters and the same ending."""
        script = "cyrillic" if re.match("[а-яё]", word.lower()) else "latin"
        new = self.next_name[f"{script} {gender}"].get(word.lower())
        if new is None:
            new = word
            known = self.next_name[f"{script} {gender}"]
            while (new := self.letters(new[:-1], "surname " + new[-1].lower()) + new[-1]).lower() in known:
                pass
            return new
        return new.upper() if word.isupper() and len(word) > 1 else new.capitalize() if word[0].isupper() else new

    def people(self, text: str) -> list[tuple[int, int, str, str]]:
        """(start, end, kind, surrogate) of the names behind each title, and of all other places that have one of them.

        A name elsewhere counts if it begins with a capital letter, in the gender
        of its first title. Single letters are only replaced behind a title.
        """
        titled, genders = {}, {}
        for title in TITLE.finditer(text):
            at, gender = title.end(), _GENDER[title[1].lower()]
            while word := NAME.match(text, at):
                if not word[0][0].isupper() or word[0].lower() in _GENDER:
                    break
                titled[word.start()] = (word[0], gender)
                genders.setdefault(word[0].lower(), gender)
                at = word.end() + 1
                if text[word.end() : at] != " ":
                    break
        if known := sorted((re.escape(name) for name in genders if len(name) > 1), key=len, reverse=True):
            for word in re.finditer(rf"(?<![^\W\d_])(?:{'|'.join(known)})(?![^\W\d_])", text, re.IGNORECASE):
                if word[0][0].isupper() and word[0].lower() in genders:
                    titled.setdefault(word.start(), (word[0], genders[word[0].lower()]))
        name = lru_cache(None)(self.name)
        return [(at, at + len(word), f"{gender} name", name(word, gender)) for at, (word, gender) in sorted(titled.items())]

    def apply(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and (kind, original, surrogate) of each replaced value."""
        values = []
        if "@" in text or re.search("[0-9]", text) or re.search("password|secret|token|key", text, re.IGNORECASE):
            for start, end, kind in numbered_values(text):
                values.append((start, end, kind, self.replace(kind, text[start:end])))
        if TITLE.search(text):
            # Names are not looked for inside the other values.
            values += self.people(_put(text, [(start, end, "\0" * (end - start)) for start, end, _, _ in values]))
        found = [(kind, text[start:end], new) for start, end, kind, new in values]
        return _put(text, sorted((start, end, new) for start, end, _, new in values)), found


def _put(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span (start, end, new) replaced; spans are in order and don't overlap."""
    parts, at = [], 0
    for start, end, new in spans:
        parts += text[at:start], new
        at = end
    return "".join(parts) + text[at:]


def _check(digits: str) -> int:
    """Luhn check digit for the digits before it."""
    total = 0
    for i, c in enumerate(reversed(re.sub("[^0-9]", "", digits))):
        total += sum(divmod(int(c) * (2 - i % 2), 10))
    return -total % 10


def replace_personal_data(docs: DataFrame, secret: bytes, text: str = "text", replaced: str = "replaced") -> DataFrame:
    """Replace the personal data in column ``text`` and add ``replaced``.

    That is an array of (kind, original, surrogate), in the order found:
    e-mail addresses, secrets behind words such as "token =", IP addresses,
    account, card, phone and identity numbers, and names that stand behind a
    title somewhere in the text, wherever else it has them. It holds personal
    data: count or check it, but don't publish it. A null text stays null. All other columns stay; an existing ``replaced`` is replaced.
    """
    docs = docs.drop(replaced)
    schema = with_fields(docs.schema, f"`{replaced}` array<struct<kind: string, original: string, surrogate: string>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("original", pa.string()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(secret)
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            done = [(None, []) if t is None else surrogates.apply(t) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([[dict(zip(("kind", "original", "surrogate"), x)) for x in f] for _, f in done], kind)]
            columns[at] = pa.array([t for t, _ in done], batch.schema.types[at])
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, replaced])

    return docs.mapInArrow(run, schema)


def clashes(docs: DataFrame, replaced: str = "replaced") -> DataFrame:
    """(kind, surrogate, originals): surrogates that stand for more than one value. None is expected."""
    plain = F.when(F.col("kind").isin("card", "phone", "id"), F.regexp_replace("original", "[^0-9]", "")).otherwise(F.lower("original"))
    pairs = docs.select(F.explode(replaced).alias("r")).select("r.*").withColumn("plain", plain)
    shape = F.when(F.col("kind").isin("card", "phone", "id"), F.regexp_replace("surrogate", "[^0-9]", "")).otherwise(F.lower("surrogate"))
    distinct = pairs.select("kind", shape.alias("surrogate"), "plain").distinct()
    return distinct.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).where("originals > 1")
