"""Byte passages that occur more than once, found with an enhanced suffix array and removed.

A suffix array of a whole corpus fits no machine, so only suffixes that can
repeat are compared:

1. Winnowing marks anchors in every document. Each window of ``length`` bytes
   holds one, at the same place wherever the window occurs.
2. Anchors whose bytes occur once are dropped. The others keep their context,
   all windows around them. Equal contexts repeat throughout and count as one.
3. Contexts that share an anchor meet in one task, large groups in tiles that
   meet pairwise. There the suffixes that share ``length`` bytes are sorted with
   their common prefixes, a stack scan walks the tree of common-prefix intervals,
   and an interval is a maximal repeat if its suffixes are preceded by different
   bytes. All its occurrences are reported, not only neighbours in the array.
4. The occurrences are joined to spans per document, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, text_bytes
from quarry.llm.rolling import RangeHasher, chosen_minima
from quarry.llm.tables import stored

PASSAGE_BYTES = 400
# Contexts in a tile; a task compares two tiles at a time.
TILE_CONTEXTS = 4_096
# Bytes of texts hashed at once: the hashes of all places of two tiles would take a worker hundreds of MB.
HASHED_BYTES = 1 << 18


def _intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals (common bytes, first, last) of suffixes in order, from what each shares with the one before.

    A stack holds the open intervals, shallow ones below deep ones; an interval
    closes when the next suffix shares less. A value of -1 closes all.
    """
    stack: list[tuple[int, int]] = []
    for at, depth in enumerate([*common.tolist(), -1]):
        first = at - 1
        while stack and stack[-1][0] > depth:
            open_depth, first = stack.pop()
            yield open_depth, first, at - 1
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def _strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all strings of ``length`` bytes within the texts that ``offsets`` mark in ``data``."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + HASHED_BYTES, "right")) - 1)
        low, high = offsets[first], offsets[last]
        windows = RangeHasher(data[low:high]).windows(length)
        end = np.repeat(offsets[first + 1 : last + 1] - low, np.diff(offsets[first : last + 1]))
        inside = np.flatnonzero(end[: len(windows)] - np.arange(len(windows)) >= length)
        starts.append(low + inside)
        hashes.append(windows[inside])
        first = last
    return np.concatenate(starts), np.concatenate(hashes)


def maximal_repeats(
    texts: list[bytes], length: int, places: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``length`` bytes, as (bytes in common, positions of all occurrences).

    Positions count in the concatenated texts. ``places`` names the place of
    each text's first byte in the corpus, for texts that may overlap each other
    there: a place counts once. What precedes a text is unknown and counts as
    different.
    """
    offsets = np.cumsum([0, *map(len, texts)])
    longest = int(np.diff(offsets).max(initial=0))
    # Zeros follow the last text, so that rests of one width can be read anywhere.
    data = np.frombuffer(b"".join([*texts, bytes(longest + 1)]), np.uint8)
    starts, keys = _strings(data, offsets, length)
    if len(starts) < 2:
        return
    # Suffixes whose first bytes occur at another place too.
    order = np.argsort(keys, kind="stable")
    starts, keys = starts[order], keys[order]
    alike = keys[1:] == keys[:-1]
    repeated = np.concatenate([[False], alike]) | np.concatenate([alike, [False]])
    starts, keys = starts[repeated], keys[repeated]
    if places is not None and len(starts):
        owner = np.searchsorted(offsets, starts, "right") - 1
        place = places[owner] + starts - offsets[owner]
        order = np.lexsort((place, keys))
        starts, keys, place = starts[order], keys[order], place[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (place[1:] != place[:-1])])
        starts, keys = starts[new], keys[new]
    if not len(starts):
        return
    # Those preceded by one and the same byte only continue a repeat that starts earlier in the same texts.
    present = np.zeros(len(data) + 1, bool)
    present[starts + 1] = True
    present[offsets[:-1]] = False
    before = np.where(present[starts], data[starts - 1].astype(np.int16), np.int16(-1))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    lowest, highest = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    keep = np.repeat((counts > 1) & ((lowest != highest) | (lowest < 0)), counts)
    starts, before, group = starts[keep], before[keep], np.repeat(np.arange(len(first)), counts)[keep]
    low = 0
    while low < len(starts):
        # Whole groups at a time, to bound the memory that the suffixes' rests take.
        high = int(np.searchsorted(group, group[min(low + (1 << 15), len(group)) - 1], "right"))
        part, own = starts[low:high], group[low:high]
        rest = offsets[np.searchsorted(offsets, part, "right")] - part - length
        width = int(rest.max()) + 1
        bytes_after = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, width)[part + length])
        bytes_after[np.arange(width) >= rest[:, None]] = 0
        order = np.lexsort((bytes_after.view(f"S{width}").reshape(-1), own))
        part, own, rest, bytes_after, left = part[order], own[order], rest[order], bytes_after[order], before[low:high][order]
        same = bytes_after[1:] == bytes_after[:-1]
        shared = np.minimum(np.where(same.all(axis=1), width, same.argmin(axis=1)), np.minimum(rest[1:], rest[:-1]))
        common = np.concatenate([[-1], np.where(own[1:] == own[:-1], shared, -1)])
        differs = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0))])
        for depth, i, j in _intervals(common):
            if differs[j] > differs[i] or left[i] < 0:
                yield length + depth, part[i : j + 1]
        low = high


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    """Anchors (row, low, high, gram, context) of rows (row, text): context is the hash of bytes low to high."""
    gram_bytes = length // 2
    span = length - gram_bytes + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            if len(data) < length:
                continue
            hasher = RangeHasher(data)
            grams = hasher.windows(gram_bytes)
            at = []
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end - start >= length:
                    at.append(start + np.flatnonzero(chosen_minima(grams[start : end - gram_bytes + 1], span)))
            if not at:
                continue
            at = np.concatenate(at)
            owner = np.searchsorted(offsets, at, "right") - 1
            start = offsets[owner]
            low = np.maximum(at - span + 1, start)
            high = np.minimum(at + length, offsets[owner + 1])
            # The anchor's place within the context is part of what has to be equal.
            context = hasher.ranges(low, high) + (at - low).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner)),
                    pa.array(low - start, pa.int32()),
                    pa.array(high - start, pa.int32()),
                    pa.array(grams[at].view(np.int64)),
                    pa.array(context.view(np.int64)),
                ],
                ["row", "low", "high", "gram", "context"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, low int, high int, gram bigint, context bigint")


def _repeats_in_cells(contexts: DataFrame, length: int) -> DataFrame:
    """Spans (row, low, high) of repeats among the contexts (row, low, cell, place, bytes) of each cell."""
    kind = contexts.schema["row"].dataType.simpleString()

    def spans(batch: pa.Table) -> pa.RecordBatch:
        texts = batch.column("bytes").to_pylist()
        offsets = np.cumsum([0, *map(len, texts)])[:-1]
        low = batch.column("low").to_numpy().astype(np.int64)
        places = batch.column("place").to_numpy() + low  # a text's hash plus the position in it
        first, last = np.full(len(texts), np.iinfo(np.int64).max), np.zeros(len(texts), np.int64)
        for common, found in maximal_repeats(texts, length, places):
            owner = np.searchsorted(offsets, found, "right") - 1
            np.minimum.at(first, owner, found - offsets[owner])
            np.maximum.at(last, owner, found - offsets[owner] + common)
        hit = np.flatnonzero(last)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("row").combine_chunks().take(pa.array(hit)),
                pa.array(low[hit] + first[hit], pa.int32()),
                pa.array(low[hit] + last[hit], pa.int32()),
            ],
            ["row", "low", "high"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cells follow one another; small ones are searched together, up to the size of a tile.
        waiting, rows = [], 0
        for batch in batches:
            cells = batch.column(batch.schema.get_field_index("cell")).to_numpy()
            edges = np.flatnonzero(cells[1:] != cells[:-1]) + 1
            for start, end in zip([0, *edges], [*edges, len(cells)]):
                part = batch.slice(start, end - start)
                new = not waiting or waiting[-1].column("cell")[-1].as_py() != cells[start]
                if new and rows + end - start > TILE_CONTEXTS and waiting:
                    yield spans(pa.Table.from_batches(waiting))
                    waiting, rows = [], 0
                waiting.append(part)
                rows += end - start
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    return contexts.mapInArrow(run, f"row {kind}, low int, high int")


def repeated_spans(rows: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Spans (row, low, high) whose union is every byte covered by a repeated string of ``length`` bytes.

    ``rows`` are (row, text); row identifies a text, and texts of 0 or null
    never repeat. A string repeats if it starts at another place too, in the
    same text or another, overlapping or not.
    """
    anchors = _anchors(rows, length)
    often = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    anchors = stored(anchors.join(stored(often), "gram"))
    contexts = anchors.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "low", "high")).alias("one")
    )
    contexts = stored(contexts)
    # Equal contexts are repeats from end to end.
    whole = anchors.join(contexts.where("copies > 1").select("gram", "context"), ["gram", "context"]).select("row", "low", "high")
    # The others are compared with all different contexts of their anchor.
    groups = (
        contexts.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"))
        .where("fewest = 1 and kinds > 1")
        .select("gram", F.ceil(F.col("kinds") / TILE_CONTEXTS).cast("int").alias("tiles"))
    )
    groups = stored(groups)
    tile = F.pmod("context", "tiles").cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64("gram", F.least(tile, other), F.greatest(tile, other))
    )
    dealt = contexts.join(groups, "gram").select("one.*", F.explode(cells).alias("cell"))
    cut = F.substr(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low"))
    passages = dealt.join(rows, "row").select("cell", "row", "low", F.xxhash64("row").alias("place"), cut.alias("bytes"))
    return whole.unionByName(_repeats_in_cells(passages.repartition("cell").sortWithinPartitions("cell"), length))


def cut_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row of ``docs``.

    ``spans`` are the maximal runs of bytes (start, end) that are removed and
    ``kept`` the remaining bytes, which need not be whole characters. A null
    text is empty. Repeated rows repeat each other, and go.
    """
    rows = docs.select(
        F.struct(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key")).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for row, text, found in zip(*[c.to_pylist() for c in batch.columns]):
                data, merged = text.encode(), []
                for low, high in sorted((s["low"], s["high"]) for s in found or ()):
                    if merged and low <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], high)
                    else:
                        merged.append({"start": low, "end": high})
                edges = [0, *[e for span in merged for e in (span["start"], span["end"])], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((row["doc_id"], len(data), merged, kept))
            types = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "n_bytes", "spans", "kept"])

    joined = rows.join(spans, "row", "left").select("row", "text", "found")
    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, spans array<struct<start int, end int>>, kept binary")
