"""How the word use of sources differs, pair by pair and word by word.

Each language keeps the terms of at least ten of its documents and numbers them
in text order. A source's counts over a range of term numbers form a segment
tree whose equal subtrees are one node, shared by all sources: ranges in which a
source has no term, or two sources the same counts, exist once. Two trees are
compared by walking down both at the same time; a pair of nodes that turns up
again is priced once, and the prices are added on the way back up.

Shares are parts of 1,000,000,000, rounded down, with two added to each count
so that a term a source lacks has a share as well. The distance of two shares
``p`` and ``q`` is ``(p - q)² / (p + q)``, rounded down; all arithmetic is on
integers.

A task compares up to 128 sources over 4096 terms, so neither a language with
most of the documents nor one with very many sources is a single task's work.

Null texts, languages and sources count as empty ones. Repeated rows count each
time. A language without kept terms has distance 0 between its sources, and an
empty table an empty result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import numbered, stored

SHARE_UNIT_DIGITS = 9
# Terms of one segment tree, and sources of one tile; a task compares two tiles.
RANGE_TERMS = 4096
TILE_SOURCES = 64
# Distinct (source, term) entries that a task counts before it passes them on.
HELD_TERMS = 500_000
SLICE_BYTES = 1 << 20
LANGUAGE = -1

# Letters A-Z and a-z and all bytes of other scripts stay, A-Z in lower case; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    spaced, start = text.encode().translate(TERM_BYTES), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + SLICE_BYTES)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, docs) over many documents at a time; a row without a term names the group."""
    counts: dict = defaultdict(lambda: (defaultdict(int), defaultdict(int)))
    held = 0

    def counted():
        for (lang, source), (count, docs) in counts.items():
            n = len(count) + 1
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * n, pa.string()),
                    "source": pa.array([source] * n, pa.string()),
                    "term": pa.array([None, *count], pa.binary()).cast(pa.string()),
                    "count": pa.array([0, *count.values()], pa.int64()),
                    "docs": pa.array([0, *(docs[t] for t in count)], pa.int64()),
                }
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            count, docs = counts[lang, source]
            held -= len(count)
            seen = set()
            for terms in terms_of(text):
                for term in terms:
                    count[term] += 1
                seen.update(terms)
            for term in seen:
                docs[term] += 1
            held += len(count)
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


class CountTrees:
    """Segment trees over the rows of ``counts`` (a power of two wide), equal subtrees being one node."""

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.children = []
        while nodes.shape[1] > 1:
            below = int(nodes.max()) + 1
            pairs, parents = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // below, pairs % below))
            nodes = parents.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def meet(self, root: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Walk the tree of ``root`` together with each of ``others``.

        Returns the distinct pairs of leaves as (index into ``others``, count,
        other count), and per level, from the top, where each distinct pair of
        nodes has its left and its right pair on the level below.
        """
        which, a, b = np.arange(len(others)), np.full(len(others), root), others
        links = []
        for children in reversed(self.children):
            below = int(max(side.max() for side in children)) + 1
            pairs = np.concatenate([(which * below + side[a]) * below + side[b] for side in children])
            pairs, link = np.unique(pairs, return_inverse=True)
            links.append(link.reshape(2, -1))
            which, a, b = pairs // below**2, pairs // below % below, pairs % below
        return which, self.counts[a], self.counts[b], links


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + 1,000,000,000 * (count + 2) / size, rounded down; long division keeps it within 64 bits."""
    whole, rest = 0, count + 2
    for _ in range(SHARE_UNIT_DIGITS // 3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // size, rest % size
    return 1 + whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _first_terms(values: np.ndarray, links: list[np.ndarray], n: int, wanted: int) -> Iterator[tuple[int, int, int]]:
    """(tree, position, value) of the ``wanted`` largest values of each of ``n`` trees, ties by position, none below 0."""
    largest = [values]
    for link in reversed(links):
        largest.insert(0, np.maximum(*largest[0][link]))
    for tree in range(n):
        branches, found = [(-largest[0][tree], 0, 0, tree)], 0
        while branches and branches[0][0] <= 0 and found < wanted:
            value, start, level, node = heapq.heappop(branches)
            if level == len(links):
                yield tree, start, -int(value)
                found += 1
                continue
            for side in (0, 1):
                below = links[level][side][node]
                at = start + side * (1 << (len(links) - level - 1))
                heapq.heappush(branches, (-largest[level + 1][below], at, level + 1, below))


def _compare(wanted: int):
    def compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
        """Partial distances between the sources of two tiles, and the leading terms of a tile met with itself."""
        groups = groups.sort_by("no")
        no, size, tile = (groups[c].to_numpy() for c in ("no", "size", "tile"))
        terms = groups["terms"][0].as_py()
        found = []
        # Places behind the last term hold -1 and cost nothing.
        table = np.full((len(no), 1 << max(terms - 1, 0).bit_length()), -1, np.int64)
        table[:, :terms] = 0
        table[np.searchsorted(no, counts["no"].to_numpy()), counts["at"].to_numpy()] = counts["count"].to_numpy()
        trees = CountTrees(table)
        (first, *_), last = tile[no != LANGUAGE], tile[-1]
        for i in np.flatnonzero((no != LANGUAGE) & (tile == first)):
            others = np.arange(i + 1, len(no)) if first == last else np.flatnonzero(tile == last)
            if not len(others):
                continue
            which, a, b, links = trees.meet(trees.roots[i], trees.roots[others])
            costs = np.zeros(len(a), np.int64)
            real = a >= 0
            costs[real] = distance(share(a[real], size[i]), share(b[real], size[others][which[real]]))
            for link in reversed(links):
                costs = costs[link[0]] + costs[link[1]]
            found += [(int(no[i]), int(no[j]), None, int(cost)) for j, cost in zip(others, costs)]
        if no[0] == LANGUAGE and terms:
            which, a, b, links = trees.meet(trees.roots[0], trees.roots[1:])
            values = np.full(len(a), -1, np.int64)
            used = b > 0
            q, p = share(a[used], size[0]), share(b[used], size[1:][which[used]])
            values[used] = np.where(p > q, distance(p, q), -1)
            found += [(int(no[1 + i]), None, at, value) for i, at, value in _first_terms(values, links, len(no) - 1, wanted)]
        columns = list(zip(*found)) or [[]] * 4
        keys = {c: pa.array([groups[c][0].as_py()] * len(found), t) for c, t in (("lang", pa.string()), ("part", pa.int64()))}
        return pa.table(keys | {c: pa.array(v, pa.int64()) for c, v in zip(("no", "other", "at", "value"), columns)})

    return compare


def _numbered_within(rows: DataFrame, group: str, by: str, number: str) -> DataFrame:
    placed = numbered(stored(rows), [group, by], "__number")
    first = placed.groupBy(group).agg(F.min("__number").alias("__first"))
    return stored(placed.join(first, group).withColumn(number, F.col("__number") - F.col("__first")).drop("__number", "__first"))


def audit(docs: DataFrame, min_docs: int = 10, leading: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``lang``, ``source`` and ``text``. Rows of part ``pair`` give a
    source's distance to each other source of its language, those of part
    ``term`` its ``leading`` terms by distance from the whole language, of those
    it uses more. ``rank`` counts from 1 by falling ``value``, then by ``item``.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(_count, "lang string, source string, term string, count bigint, docs bigint")
    used = stored(partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))

    kept = used.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    kept = _numbered_within(kept.where(F.col("docs") >= min_docs).drop("docs"), "lang", "term", "id")
    counts = stored(used.drop("docs").join(kept.drop("count"), ["lang", "term"]).select("lang", "source", "id", "count"))

    sources = _numbered_within(used.where("term is null").select("lang", "source"), "lang", "source", "no")
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    langs = sources.groupBy("lang").agg((F.max("no") + 1).alias("sources")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("words")), "lang", "left"
    ).select("lang", F.expr(f"(sources - 1) div {TILE_SOURCES} + 1").alias("tiles"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "words")])
    langs = stored(langs)
    groups = sources.join(sizes, ["lang", "source"], "left").join(langs.drop("words"), "lang").select(
        "lang", "source", "no", F.expr(f"no div {TILE_SOURCES}").alias("tile"), "tiles", "terms",
        (F.coalesce("words", F.lit(0)) + 2 * F.col("terms")).alias("size"),
    )
    groups = stored(groups)

    def met(rows: DataFrame) -> DataFrame:
        """Rows of sources once per tile that their own tile is compared with."""
        tiles = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
        return tiles.withColumn("a", F.least("tile", "with")).withColumn("b", F.greatest("tile", "with"))

    def of_language(rows: DataFrame) -> DataFrame:
        """Rows of whole languages once per tile met with itself."""
        tiles = rows.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
        return tiles.withColumn("no", F.lit(LANGUAGE).cast("bigint")).withColumn("a", F.col("tile")).withColumn("b", F.col("tile"))

    part = F.expr(f"id div {RANGE_TERMS}").alias("part")
    at = (F.col("id") % RANGE_TERMS).alias("at")
    by_source = met(counts.join(groups, ["lang", "source"])).select("lang", part, "a", "b", "no", at, "count")
    by_lang = of_language(kept.join(langs.select("lang", "tiles"), "lang")).select("lang", part, "a", "b", "no", at, "count")

    everyone = met(groups).select("lang", "a", "b", "no", "tile", "size", "terms").unionByName(
        of_language(langs.withColumn("size", F.col("words") + 2 * F.col("terms"))).select("lang", "a", "b", "no", "tile", "size", "terms")
    )
    ranges = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.expr(f"(terms - 1) div {RANGE_TERMS}"), F.lit(0)))
    here = F.least(F.col("terms") - F.col("part") * RANGE_TERMS, F.lit(RANGE_TERMS))
    everyone = stored(everyone.withColumn("part", F.explode(ranges)).withColumn("terms", here))

    tasks = ["lang", "part", "a", "b"]
    compared = by_source.unionByName(by_lang).groupBy(*tasks).cogroup(everyone.groupBy(*tasks))
    found = stored(compared.applyInArrow(_compare(leading), "lang string, part bigint, no bigint, other bigint, at bigint, value bigint"))

    pairs = found.where("other is not null").groupBy("lang", "no", "other").agg(F.sum("value").alias("value"))
    both = pairs.unionByName(pairs.select("lang", F.col("other").alias("no"), F.col("no").alias("other"), "value"))
    names = groups.select("lang", "no", "source")
    pairs = both.join(names, ["lang", "no"]).join(names.select("lang", F.col("no").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    best = Window.partitionBy("lang", "no").orderBy(F.col("value").desc(), "id")
    terms = found.where("at is not null").withColumn("id", F.col("part") * RANGE_TERMS + F.col("at"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= leading)
    terms = terms.join(names, ["lang", "no"]).join(kept.select("lang", "id", "term"), ["lang", "id"])
    return pairs.unionByName(terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
