"""Packing documents into training sequences by best-fit decreasing.

Documents are tokenised, cut only where they are longer than a sequence, and
packed in groups of bounded size, one task each. Spark sorts a group by falling
length; the task then puts every piece into the open sequence with the least
room that still suffices, found by a segment tree over remaining capacities in
logarithmic time. Only the open sequences' remaining room is held in memory.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_fields
from quarry.llm.tables import stored

SEQUENCE_TOKENS = 2048
# Pieces packed together. Each group leaves at most a few sequences less full than one global packing would.
GROUP_PIECES = 50_000
# Words whose ids a worker keeps for reuse, in each of two generations.
KNOWN_WORDS = 400_000


MARKS = b".,!"


def _parts(word: bytes) -> tuple[bytes, ...]:
    """A lower-case word apart from the marks after its last letter, which are always tokens of their own."""
    core = word.rstrip(MARKS)
    if len(core) < len(word) and core[-1:].isalpha():
        return core, word[len(core) :]
    return (word,)


def _places_of_none(values: list) -> Iterator[int]:
    at = -1
    for _ in range(values.count(None)):
        at = values.index(None, at + 1)
        yield at


def word_ends(tokenizer_json: str) -> np.ndarray:
    """Per token id, whether the token ends a word."""
    content = json.loads(tokenizer_json)
    vocabulary, suffix = content["model"]["vocab"], content["model"].get("end_of_word_suffix")
    ids = [*vocabulary.values(), *[token["id"] for token in content.get("added_tokens") or ()]]
    ends = np.zeros(max(ids, default=0) + 1, bool)
    if suffix:
        ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return ends


class WordEncoder:
    """Encodes words with a tokenizer from the tokenizers library, plain ones many at a time.

    Words of letters only are joined by spaces and encoded as one text, and the
    ids are dealt back to them at the tokens that end a word. If their number
    is not that of the words, or the tokenizer has no such tokens, each word is
    encoded on its own, as words with other characters always are.
    """

    TOGETHER = 1_000

    def __init__(self, tokenizer_json: str, ends: np.ndarray):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # Words come once each, so the library's own cache only costs time, and a worker keeps it after the task.
        self.tokenizer.model._resize_cache(0)
        self.ends = ends

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian unsigned 32-bit numbers."""
        plain, single = [], []
        for word in words:
            (plain if word.isalpha() else single).append(word)
        groups = [plain[i : i + self.TOGETHER] for i in range(0, len(plain), self.TOGETHER)]
        found: dict[str, bytes] = {}
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(group) and ends[-1] == 4 * len(ids):
                content = ids.tobytes()
                found.update((word, content[start:end]) for word, start, end in zip(group, [0, *ends], ends))
            else:
                single += group
        encoded = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        found.update((word, array("I", e.ids).tobytes()) for word, e in zip(single, encoded))
        return found


class KnownWords:
    """Ids of words met before. A full table becomes the older one, and only words met again move to the new one."""

    def __init__(self, encoder: WordEncoder, limit: int = KNOWN_WORDS):
        self.encoder, self.limit = encoder, limit
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _add(self, words: set[bytes]) -> None:
        """Take words into the table, from the older one or by encoding them."""
        self.ids.update((word, self.older[word]) for word in words & self.older.keys())
        new = [word.decode() for word in words if word not in self.ids]
        self.ids.update((word.encode(), ids) for word, ids in self.encoder.encode(new).items())

    def of_texts(self, texts: list[list[bytes]]) -> list[list[bytes]]:
        """The ids of each text's words."""
        if len(self.ids) > self.limit:
            self.ids, self.older = {}, self.ids
        # Each word is looked up once; only those that are not in the table are looked at again.
        found = [list(map(self.ids.get, words)) for words in texts]
        gaps = [list(_places_of_none(ids)) for ids in found]
        missing = {word for words, places in zip(texts, gaps) for word in map(words.__getitem__, places)}
        parts = {word: _parts(word) for word in missing if word[-1] in MARKS and word not in self.older}
        self._add(missing - parts.keys() | {part for pair in parts.values() for part in pair if part not in self.ids})
        self.ids.update((word, b"".join([self.ids[part] for part in pair])) for word, pair in parts.items() if len(pair) > 1)
        for words, ids, places in zip(texts, found, gaps):
            for at in places:
                ids[at] = self.ids[words[at]]
        return found


@lru_cache(maxsize=1)
def _worker_words(tokenizer_json: str, limit: int) -> KnownWords:
    """A table that stays between the tasks that a Python worker runs."""
    return KnownWords(WordEncoder(tokenizer_json, word_ends(tokenizer_json)), limit)


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_TOKENS,
    text: str = "text",
    doc_id: str = "doc_id",
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Tokenise each text, end it with id 0 and cut it into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), ids being little-endian
    unsigned 32-bit numbers. ``tokenizer_json`` is the content of a tokenizer
    file that ignores case and whose pre-tokenizer never joins text across ASCII
    white space, so each word is encoded once and its ids are reused. A null or empty text is the
    single id 0. Python workers keep the ids of up to twice ``known_words`` words, about 150 bytes each,
    for as long as they live: fewer cost time, not results.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    width = 4 * capacity
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _worker_words(content.value, known_words)
        for batch in slices(batches, "text"):
            texts = [(t or "").encode().lower().split() for t in batch.column(1).to_pylist()]
            out = []
            for key, ids in zip(batch.column(0).to_pylist(), known.of_texts(texts)):
                ids = b"".join(ids) + bytes(4)
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    out.append((key, piece, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


class OpenSequences:
    """Open sequences by remaining room, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # 1: some open sequence has its room in this node's range
        self.open: dict[int, list[int]] = {}
        self.count = 0

    def _tightest(self, length: int) -> int | None:
        """Smallest room of at least ``length`` that an open sequence has."""
        node = self.leaves + length
        filled = self.filled
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.count
            self.count += 1
        else:
            sequence = self.open[room].pop()
            if not self.open[room]:
                node = self.leaves + room
                self.filled[node] = 0
                while node > 1 and not self.filled[node ^ 1]:
                    node >>= 1
                    self.filled[node] = 0
        left = room - length
        if left:
            self.open.setdefault(left, []).append(sequence)
            node = self.leaves + left
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length (1 to ``capacity``).

    The pieces of a sequence lie one after another from offset 0. Sequence
    numbers are unique but not consecutive. Other columns stay.
    """
    pieces = stored(pieces)
    groups = max(1, pieces.count() // group_pieces)
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).cast("int"))
    dealt = dealt.repartition(groups, "__group").sortWithinPartitions("__group", F.desc("length"), "doc_id", "piece")
    schema = with_fields(pieces.schema, "sequence_id bigint, offset bigint")
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = None, None
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            numbers, offsets = [], []
            for at, length in zip(column["__group"].to_pylist(), column["length"].to_pylist()):
                if at != group:
                    group, sequences = at, OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                numbers.append((group << 40) + sequence)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*[column[c] for c in names[:-2]], pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())], names
            )

    return dealt.mapInArrow(run, schema)
