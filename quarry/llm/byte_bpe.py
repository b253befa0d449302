"""Byte-level BPE encoding and decoding with a rank queue made for very long pieces.

A text is cut into pieces by a split pattern and each piece is merged on its
own, lowest rank first and leftmost first within a rank. Many pieces go through
one queue: they lie one after another with a byte between them that no text
holds, so no pair spans two. The pairs that could be merged wait in one bucket
per rank. A two-level bitmap marks the ranks whose buckets hold something, so the
next rank is found with two find-first-set steps however many pairs wait. Symbols
form a linked list over byte positions; a pair that has changed since it was
queued is stale and skipped when it comes up. A piece of n bytes takes
O(n log n), where rescanning would take O(n^2).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_fields

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose ids a task keeps for reuse; the table starts anew when it is full.
KNOWN_PIECES = 400_000
# Only pieces up to this many characters are kept for reuse.
SHORT_PIECE = 64

_BITS = 8  # a bitmap word covers 2**_BITS ranks
_BETWEEN = b"\xff"  # never part of UTF-8


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and ranks from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class Encoder:
    """Encodes with given ranks; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.pairs = {token: rank for token, rank in ranks.items() if len(token) > 1 and _BETWEEN not in token}
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.double = np.full(1 << 16, -1, np.int32)  # rank of each two-byte token
        for token, rank in self.pairs.items():
            if len(token) == 2:
                self.double[token[0] << 8 | token[1]] = rank
        self.words = (max(ranks.values()) >> _BITS) + 1

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as 32-bit numbers."""
        text = _BETWEEN.join([b"", *pieces, b""])
        codes = np.frombuffer(text, np.uint8)
        pair_ranks = np.append(self.double[codes[:-1].astype(np.int32) << 8 | codes[1:]], np.int32(-1))
        rank_of = self.pairs.get
        ids = self.single[codes].tolist()
        waiting = pair_ranks.tolist()  # rank of the pair that starts here; -1: none, -2: no symbol starts here any more
        after = list(range(1, len(text) + 2))  # start of the next symbol, which is also this one's end
        before = list(range(-1, len(text)))
        order = np.argsort(pair_ranks, kind="stable")
        distinct, first = np.unique(pair_ranks[order], return_index=True)
        buckets = {rank: at.tolist() for rank, at in zip(distinct.tolist(), np.split(order, first[1:])) if rank >= 0}
        words = [0] * self.words  # bit r % 256 of word r // 256: rank r has a bucket
        summary = 0  # bit w: word w is not zero
        for rank in buckets:
            words[rank >> _BITS] |= 1 << (rank & 255)
            summary |= 1 << (rank >> _BITS)
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << _BITS) + (bits & -bits).bit_length() - 1
            words[word] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
            bucket = buckets.pop(rank)
            bucket.sort()
            for place, at in enumerate(bucket):
                if waiting[at] != rank:
                    continue  # stale: one of the two symbols has been merged since
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                waiting[gone] = -2
                ids[at] = rank
                left = before[at]
                waiting[at] = ahead = rank_of(text[at : after[end]], -1)
                waiting[left] = behind = rank_of(text[left:end], -1)
                if ahead >= 0:
                    if ahead in buckets:
                        buckets[ahead].append(at)
                    else:
                        buckets[ahead] = [at]
                        words[ahead >> _BITS] |= 1 << (ahead & 255)
                        summary |= 1 << (ahead >> _BITS)
                if behind >= 0:
                    if behind in buckets:
                        buckets[behind].append(left)
                    else:
                        buckets[behind] = [left]
                        words[behind >> _BITS] |= 1 << (behind & 255)
                        summary |= 1 << (behind >> _BITS)
                if (0 <= ahead < rank or 0 <= behind < rank) and place + 1 < len(bucket):
                    buckets[rank] = bucket[place + 1 :]  # the new pair comes before the rest of this bucket
                    words[word] |= 1 << (rank & 255)
                    summary |= 1 << word
                    break
        symbols = np.flatnonzero(np.array(waiting) != -2)
        found = np.array(ids, np.int32)[symbols].tobytes()
        edges = (4 * np.flatnonzero(codes[symbols] == _BETWEEN[0])).tolist()
        return [found[start + 4 : end] for start, end in zip(edges, edges[1:])]

    def encode_all(self, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
        """Ids of each text, as 32-bit numbers. ``known`` has the ids of pieces seen before and takes the new short ones."""
        pieces = [self.split(text) for text in texts]
        new = list({piece for some in pieces for piece in some if piece not in known})
        coded = [piece.encode() for piece in new]
        whole = {piece: self.ranks[code].to_bytes(4, "little") for piece, code in zip(new, coded) if code in self.ranks}
        rest = [at for at, piece in enumerate(new) if piece not in whole]
        known.update(whole)
        known.update(zip([new[at] for at in rest], self.merge([coded[at] for at in rest])))
        ids = [b"".join(map(known.__getitem__, some)) for some in pieces]
        for piece in new:
            if len(piece) > SHORT_PIECE:
                del known[piece]
        return ids

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_all([text], {})[0], np.int32).tolist()


class Decoder:
    """Turns lists of ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list; a null list gives none, an id without a token is an error."""
        ids = ids.fill_null([])
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id has no token")
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode(docs: DataFrame, ranks_content: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` (array of int) to each row: the text's tokens, without special ones.

    ``ranks_content`` is the content of a rank file. A null or empty text has
    no ids. All other columns stay; an existing ``ids`` is replaced.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(ranks_content)
    docs = docs.drop("ids").withColumn(text, F.coalesce(F.col(text), F.lit("")))
    schema = with_fields(docs.schema, "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(parse_ranks(content.value), pattern)
        known: dict[str, bytes] = {}
        for batch in slices(batches, text):
            if len(known) > KNOWN_PIECES:
                known.clear()
            ids = encoder.encode_all(batch.column(batch.schema.get_field_index(text)).to_pylist(), known)
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, schema)


def decode(rows: DataFrame, ranks_content: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes of the tokens in ``ids``; null ids give no bytes."""
    content = rows.sparkSession.sparkContext.broadcast(ranks_content)
    rows = rows.drop("decoded")
    schema = with_fields(rows.schema, "decoded binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(parse_ranks(content.value))
        for batch in batches:
            decoded = decoder.decode(batch.column(batch.schema.get_field_index(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, schema)
