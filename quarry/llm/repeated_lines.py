"""Runs of lines that an earlier place of the corpus already has, found by winnowing line hashes and deleted.

Of every ``run_lines`` lines in a row, the one with the smallest hash is a
fingerprint, so equal runs have the same fingerprint at the same place. Runs
with many words may have fewer lines, so that copies of long texts without line
breaks are found too. Only fingerprints leave a text, each with the runs that
reach from it to both sides, as hashes. Places are joined by fingerprint, then
extended both ways: where the lines before and after agree too, all places but
the first lose the run. Runs that overlap add up to the whole repeated stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, text_bytes
from quarry.llm.rolling import mix
from quarry.llm.tables import stored

RUN_LINES = 3

# Shorter runs count if they hold so many words.
LONG_WORDS = 50

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _line_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128 bits per line, as two numbers: with 64, some of very many different runs would be taken for equal."""
    view = memoryview(data)
    digests = b"".join(blake2b(view[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist()))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _fingerprints(rows: DataFrame, run_lines: int, long_words: int) -> DataFrame:
    """Per place of a fingerprint: (row, line, fingerprint, runs).

    ``runs`` are the runs of lines whose smallest hash is at this place: how many
    lines they have before it and in all, and the two halves of their hash.
    """
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, run_lines + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            found = []
            breaks = np.flatnonzero(data == 10)
            inside = np.append(~_SPACE[data], False)
            begins = inside & ~np.append(False, inside[:-1])
            begins[offsets] = inside[offsets]
            words = np.flatnonzero(begins)
            for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                inner = breaks[np.searchsorted(breaks, start) : np.searchsorted(breaks, end)]
                starts, ends = np.append(start, inner + 1), np.append(inner, end)
                before, until = np.searchsorted(words, starts), np.searchsorted(words, ends)
                digests = None
                for size in range(1, min(run_lines, len(starts)) + 1):
                    count = len(starts) + 1 - size
                    at = np.arange(count) if size == run_lines else np.flatnonzero(until[size - 1 :] - before[:count] >= long_words)
                    if len(at):
                        digests = _line_digests(data, starts, ends) if digests is None else digests
                        lines = digests[at[:, None] + np.arange(size)]
                        least = lines[:, :, 0].argmin(axis=1)
                        hashes = mix((lines * factors[:size, None]).sum(axis=1))
                        found.append((np.full(len(at), row), at + least, lines[:, :, 0].min(axis=1), least, np.full(len(at), size), hashes))
            if found:
                columns = [np.concatenate(parts) for parts in zip(*found)]
                order = np.lexsort((columns[1], columns[0]))
                owners, places, prints, ahead, sizes, hashes = (column[order] for column in columns)
                first = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (np.diff(places) != 0)))
                reach = pa.StructArray.from_arrays(
                    [pa.array(ahead, pa.int32()), pa.array(sizes, pa.int32()), *[pa.array(half) for half in hashes.view(np.int64).T.copy()]],
                    ["before", "size", "low", "high"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owners[first])),
                        pa.array(places[first], pa.int32()),
                        pa.array(prints[first].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), reach),
                    ],
                    ["row", "line", "fingerprint", "runs"],
                )

    runs = "array<struct<before: int, size: int, low: bigint, high: bigint>>"
    return rows.mapInArrow(run, f"row {kind}, line int, fingerprint bigint, runs {runs}")


def without_repeated_runs(
    docs: DataFrame, run_lines: int = RUN_LINES, text: str = "text", doc_id: str = "doc_id", long_words: int = LONG_WORDS
) -> DataFrame:
    """(doc_id, n_lines, removed, text) per row of ``docs``.

    A line goes if it lies in a run of ``run_lines`` lines, or of fewer with
    ``long_words`` words or more, that begins at an earlier place too, by doc_id
    and then line, so the first place of a run keeps it unless other runs that
    overlap it came earlier. Short common lines stay. Words lie between ASCII
    white space. ``removed`` lists
    the line numbers that went, from 0, and ``text`` is the rest. Lines end at
    line feeds and are compared as they are. A null text stays null and has no
    lines; a null doc_id comes first. Rows repeated with doc_id and text count
    as one place, and stay.
    """
    rows = docs.select(
        F.struct(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key")).alias("row"),
        F.col(text).alias("text"),
    )
    places = stored(_fingerprints(rows.where("text IS NOT NULL"), run_lines, long_words))
    shared = places.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    met = places.join(stored(shared), "fingerprint").select("row", "line", F.inline("runs"))
    runs = stored(met.select("row", (F.col("line") - F.col("before")).alias("line"), "size", "low", "high"))
    first = runs.groupBy("low", "high").agg(F.min(F.struct("row", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = runs.join(stored(first.drop("n")), ["low", "high"]).where(F.struct("row", "line") != F.col("first"))
    covered = later.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("line", "size"))).alias("starts"))
    marked = rows.join(covered, "row", "left").withColumn("lines", F.split("text", "\n", -1))
    gone = F.array_sort(
        F.array_distinct(F.flatten(F.transform("starts", lambda at: F.sequence(at["line"], at["line"] + at["size"] - 1))))
    )
    removed = F.coalesce(F.when(F.col("starts").isNotNull(), gone), F.array().cast("array<int>"))
    # The stretches of lines between those removed.
    edges = F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("lines")))
    between = lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1)
    rest = F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed")), between))
    return marked.withColumn("removed", removed).withColumn("edges", edges).select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        "removed",
        F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
    )
