"""Near copies: documents whose sets of word shingles overlap by a given share, and their groups.

1. Each document's shingle set gives a signature of min-hashes, kept to 16 bits
   each. Documents with equal sets are one class from here on.
2. A multi-index join finds signatures that differ in few places. The signature
   is split into chunks; if two signatures differ in fewer than twice as many
   places as there are chunks, some chunk differs in one place at most
   (pigeonhole). Every chunk is therefore indexed once per place left out, and
   all pairs within that distance share an index key.
3. Classes that share keys form candidate groups. A group's texts meet in one
   task, or, if it is large, in tiles of similar set size that meet pairwise, and
   links are confirmed on the full shingle sets.
4. Links are joined to components.

No pair is emitted on the way: keys tie a class to one partner, and a confirmed
tile returns one row per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, text_bytes
from quarry.llm.components import connected_components
from quarry.llm.rolling import RangeHasher, mix
from quarry.llm.tables import stored
from quarry.operators.joins import broadcast_if_small

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80

# Nine chunks of five: pairs that differ in up to 17 of 45 places share a key. At a similarity of 0.8
# a place differs with probability 0.2, and a pair is missed about 6 times in a million.
CHUNKS, CHUNK_PLACES = 9, 5

# Shingles and documents that one tile holds; a confirmation task holds two tiles at a time.
TILE_SHINGLES, TILE_DOCUMENTS = 500_000, 700

# Rows and bytes up to which the texts to compare, or to drop, are named to every task; beyond, texts are shuffled.
BROADCAST = 500_000, 32 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its runs of ``words`` words.

    Words lie between ASCII white space, and A-Z count as a-z. A text with
    fewer words has one shingle of all of them; one without words has none.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return [np.empty(0, np.uint64)] * (len(offsets) - 1)
    data = _LOWER[data]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = RangeHasher(data).ranges(starts, ends)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i : i + len(runs)] * factors[i]
    runs = mix(runs)
    first = np.searchsorted(starts, offsets)
    sets = []
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= words:
            sets.append(np.unique(runs[low : high - words + 1]))
        else:
            short = hashes[low:high]
            sets.append(mix((short * factors[: len(short)]).sum(keepdims=True) + np.uint64(len(short))) if len(short) else short)
    return sets


def _index_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One key per chunk of the signature and place left out of it."""
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(lowest, (multipliers[:, None] * part[None, :]).min(axis=1), out=lowest)
    places = (mix(lowest) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_PLACES)
    keys = np.empty((CHUNKS, CHUNK_PLACES), np.uint64)
    for out in range(CHUNK_PLACES):
        rest = np.zeros(CHUNKS, np.uint64)
        for i in range(CHUNK_PLACES):
            if i != out:
                rest = (rest << np.uint64(16)) | places[:, i]
        keys[:, out] = mix(rest + mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_PLACES) + np.uint64(out + 1)))
    return keys.reshape(-1)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, keys) per row of (doc_id, text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = np.random.default_rng(45).integers(0, 2**63, CHUNKS * CHUNK_PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column(2), words)
            ids = [mix(s).sum().tobytes() + (s * mix(s ^ np.uint64(len(s)))).sum().tobytes() if len(s) else None for s in sets]
            keys = [_index_keys(s, multipliers).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, keys array<bigint>")


def link_labels(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Per set, the smallest index of a set it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * both >= percent * (sizes.sum() - both) else 1])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner = np.repeat(np.arange(n), sizes)
    labels = np.arange(n)
    # A set can only be linked if enough of its shingles occur elsewhere at all.
    able = np.flatnonzero(100 * np.bincount(owner[shared], minlength=n) >= percent * sizes)
    if len(able) < 2:
        return labels
    row = np.full(n, -1)
    row[able] = np.arange(len(able))
    shared &= row[owner] >= 0
    rows, (_, columns) = row[owner[shared]], np.unique(place[shared], return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(able), len(able)), np.float32)
    width = 2048
    for at in range(0, int(columns[-1]) + 1, width):
        low, high = np.searchsorted(columns, [at, at + width])
        part = np.zeros((len(able), width), np.float32)
        part[rows[low:high], columns[low:high] - at] = 1
        common += part @ part.T
    common = common.astype(np.int32)
    sizes = sizes[able].astype(np.int32)
    linked = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    own = np.arange(len(able), dtype=np.int32)
    while True:
        lower = np.where(linked, own[None, :], np.int32(len(able))).min(axis=1)
        lower = lower[lower]
        if (lower == own).all():
            break
        own = lower
    labels[able] = able[own]
    return labels


def _confirm(members: DataFrame, words: int) -> DataFrame:
    """Links (a, b) that join all linked members of each cell; members are (cell, node, text), sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(nodes: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
            if len(sets) < 2:
                return [], []
            labels = link_labels(sets)
            return zip(*[(nodes[i], nodes[j]) for i, j in enumerate(labels) if i != j]) if (labels != np.arange(len(labels))).any() else ([], [])

        cell, nodes, sets = None, [], []
        for batch in slices(batches, "text"):
            a, b = [], []
            for at, node, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), words)):
                if at != cell:
                    left, right = links(nodes, sets)
                    a += left
                    b += right
                    cell, nodes, sets = at, [], []
                nodes.append(node)
                sets.append(shingles)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        a, b = links(nodes, sets)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return members.mapInArrow(run, "a bigint, b bigint")


def _cells(members: DataFrame) -> DataFrame:
    """Deal the members (group, node, n_shingles, ...) of candidate groups to cells where they are compared.

    Linked sets differ in size by a factor of at most 1.25, so a large group is
    cut into size steps a little wider than that, a step into tiles, and only
    tiles of the same or neighbouring steps meet.
    """
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(math.log(1.26))).cast("int")
    sized = members.withColumn("step", step)
    tiles = F.ceil(F.greatest(F.sum("n_shingles") / TILE_SHINGLES, F.count(F.lit(1)) / TILE_DOCUMENTS)).cast("int")
    steps = sized.groupBy("group", "step").agg(
        tiles.alias("tiles"), F.sum("n_shingles").alias("shingles"), F.count(F.lit(1)).alias("documents")
    )
    large = (
        steps.groupBy("group")
        .agg(
            F.sum("shingles").alias("shingles"),
            F.sum("documents").alias("documents"),
            F.map_from_entries(F.collect_list(F.struct("step", "tiles"))).alias("tiles_of"),
        )
        .where((F.col("shingles") > TILE_SHINGLES) | (F.col("documents") > TILE_DOCUMENTS))
        .select("group", "tiles_of")
    )
    large = stored(large)
    own = F.pmod(F.xxhash64("node"), F.col("tiles_of")[F.col("step")]).cast("int")

    def meetings(other_step: F.Column, cell) -> F.Column:
        return F.when(
            F.map_contains_key("tiles_of", other_step),
            F.transform(F.sequence(F.lit(0), F.col("tiles_of")[other_step] - 1), cell),
        ).otherwise(F.array().cast("array<bigint>"))

    at = F.col("step")
    cells = F.when(F.col("tiles_of").isNull(), F.array(F.xxhash64("group"))).otherwise(
        F.concat(
            meetings(at, lambda j: F.xxhash64("group", at, F.least("tile", j), at, F.greatest("tile", j))),
            meetings(at + 1, lambda j: F.xxhash64("group", at, "tile", at + 1, j)),
            meetings(at - 1, lambda j: F.xxhash64("group", at - 1, j, at, "tile")),
        )
    )
    return sized.join(large, "group", "left").withColumn("tile", own).withColumn("cell", F.explode(cells))


def near_copy_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) per row; ``text_key`` is a 64-bit hash of the text.

    Texts are compared by their runs of ``words`` words; longer runs link fewer.
    ``component_id`` is the smallest doc_id that can be reached over links and
    ``kept`` marks the rows that carry it. A null or empty text, or one of
    white space, has no shingles and is linked with nothing. A null doc_id is
    never a component_id of others. Repeated rows are linked like any copies.
    """
    rows = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text")
    )
    sketches = stored(_sketches(rows, words))
    classes = (
        sketches.where("set_id is not null")
        .groupBy(F.xxhash64("set_id").alias("node"))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n_shingles", "keys")).alias("first"))
        .select("node", "first.doc_id", "first.text_key", "first.n_shingles", "first.keys")
    )
    classes = stored(classes)
    keyed = classes.select("node", F.explode("keys").alias("key"))
    partners = keyed.groupBy("key").agg(F.min("node").alias("partner"), F.max("node").alias("last")).where("partner != last")
    near = keyed.join(stored(partners.select("key", "partner")), "key").where("node != partner").select(F.col("node").alias("a"), F.col("partner").alias("b"))
    groups = connected_components(near)
    members = stored(
        _cells(
            stored(classes.select("node", "doc_id", "text_key", "n_shingles").join(groups.withColumnRenamed("component", "group"), "node"))
        ).select("cell", "node", "doc_id", "text_key")
    )
    row_key = [F.coalesce("doc_id", F.lit(-1)).alias("row_id"), "text_key"]
    texts = rows.select(*row_key, "text").join(broadcast_if_small(members.select(*row_key, "cell", "node"), *BROADCAST), ["row_id", "text_key"])
    dealt = texts.select("cell", "node", "text").repartition("cell").sortWithinPartitions("cell", "node")
    components = connected_components(_confirm(dealt, words))
    named = (
        classes.select("node", "doc_id")
        .join(components, "node")
        .withColumnRenamed("doc_id", "first_id")
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("lowest"))
    joined = named.join(lowest, "component").select("node", "lowest")
    own = classes.select("node", F.col("doc_id").alias("own")).join(joined, "node", "left")
    result = sketches.withColumn("node", F.xxhash64("set_id")).join(stored(own), "node", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("lowest", "own"))
    return result.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with one of each group of near copies, the one with the smallest doc_id; all columns stay."""
    gone = near_copy_groups(docs, text, doc_id, words).where("not kept").select(F.struct("doc_id", "text_key").alias("__row"))
    row = F.struct(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"))
    return docs.withColumn("__row", row).join(broadcast_if_small(stored(gone.distinct()), *BROADCAST), "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
