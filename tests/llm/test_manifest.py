"""Manifest and proofs against a plain tree over rows made up for the test."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm import manifest


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([plain_hash(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of rows (source, doc_id, leaf, replacement)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2:])):
        groups.setdefault(row[0], []).append(row)
    trees = [plain_tree([r[2] for r in group]) for group in groups.values()]
    top = plain_tree([tree[-1][0] for tree in trees])
    found = []
    for group_at, (tree, group) in enumerate(zip(trees, groups.values())):
        for row_at, row in enumerate(group):
            folded, siblings = row[3], []
            for levels, at in ((tree, row_at), (top, group_at)):
                for level in levels[:-1]:
                    first = at // 16 * 16
                    left, right = level[first:at], level[at + 1 : first + 16]
                    siblings += left + right
                    folded = plain_hash(*left, folded, *right)
                    at //= 16
            found.append((row[1], row[2], tree[-1][0], top[-1][0], plain_hash(*siblings), folded))
    return sorted(found, key=repr)


def test_proofs_equal_a_plain_tree(spark):
    # One group spans several subtrees of a task, others have one row, a full run, a run and one more, or no name.
    sizes = {"big": 4200, "one": 1, "run": 16, "more": 17, "": 3, None: 5, "Zürich": 2, **{f"s{i}": 1 for i in range(300)}}
    rows = [(source, i * 7 % 5003, plain_hash(f"{source}{i}"), plain_hash(f"{source}{i * (i % 3)}")) for source, n in sizes.items() for i in range(n)]
    rows += [("run", None, plain_hash("null id"), plain_hash("x")), rows[0], rows[0]]
    leaves = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string, replacement string")
    got = manifest.prove(leaves.withColumn("at", F.lit("x")).withColumn("tree", F.lit(1)).repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_proofs(rows)


def test_a_single_leaf_is_the_root(spark):
    row = manifest.prove(spark.createDataFrame([(None, 1, "a" * 64, "b" * 64)], "source string, doc_id bigint, leaf string, replacement string")).first()
    assert tuple(row) == (1, "a" * 64, "a" * 64, "a" * 64, plain_hash(), "b" * 64)


def test_no_leaves(spark):
    leaves = spark.createDataFrame([], "source string, doc_id bigint, leaf string, replacement string")
    assert manifest.prove(leaves).collect() == []


def test_row_digest_tells_nulls_and_bounds_apart(spark):
    rows = [(None, "ab", "c"), (None, "a", "bc"), (1, "ab", None), (1, "ab", "-"), (1, "ab", ""), (1, "é" * 100_000, "")]
    got = [r[0] for r in spark.createDataFrame(rows, "n int, a string, b string").select(manifest.row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert got == [plain_hash(*map(field, row)) for row in rows]
