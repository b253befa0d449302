"""Exact duplicates against a digest index that outlives the job.

The index is a Parquet table of (digest, keep_id), bucketed and sorted by
digest. New documents are reduced to one row per digest, matched with the index
by a sort-merge anti-join in which the index side is read bucket by bucket
without a shuffle, and the digests not seen before are appended. Running a load
again adds nothing, so an interrupted job can simply be repeated.

Texts count as equal when they are the same after each run of ASCII white space
is replaced by one space; a null text equals an empty one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.streaming.batches import read_batches

# Fewest buckets of an index, and the digests that one bucket should hold.
DIGEST_BUCKETS = 32
BUCKET_DIGESTS = 20_000_000


def normal_text(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, digest) per row: SHA-256 of the normal text in UTF-8, as 32 bytes."""
    return docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(normal_text(F.col(text)).cast("binary"), 256)).alias("digest"),
    )


class DigestIndex:
    """A persistent digest index in ``folder``, created when it is not there yet.

    A new index gets ``buckets``, or as many as the digests ``expected`` over
    its life need. The number is kept beside it, and holds from then on.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None, expected: int = 0):
        self.spark, self.folder = spark, folder
        self.buckets = self._kept_buckets(buckets or max(DIGEST_BUCKETS, -(-expected // BUCKET_DIGESTS)))
        buckets = self.buckets
        self.name = "digest_index_" + hashlib.sha1(folder.encode()).hexdigest()[:16]
        quoted = folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )

    def _kept_buckets(self, wanted: int) -> int:
        """The number of buckets noted when the index was made; ``wanted`` is noted if there is none."""
        note = read_batches(self.spark, self.folder.rstrip("/") + "-buckets", "buckets int").select("buckets").first()
        if note is None:
            self.spark.createDataFrame([(wanted,)], "buckets int").write.parquet(self.folder.rstrip("/") + "-buckets")
        return note["buckets"] if note else wanted

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, load: DataFrame) -> None:
        """Append the digests of ``load`` (doc_id, digest) that the index lacks, each with its smallest doc_id."""
        groups = load.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        new = groups.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        (
            new.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.format("parquet")
            .mode("append")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .option("path", self.folder)
            .saveAsTable(self.name)
        )


def decide(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Add keep_id, group_size and kept to rows of (doc_id, digest) that the index covers.

    ``keep_id`` is the document the index holds for the digest and
    ``group_size`` counts the rows with that digest. A row that appears twice
    with the kept doc_id is marked kept both times.
    """
    sizes = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stored(sizes.join(index.table(), "digest"))
    return rows.join(groups, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def without_copies(docs: DataFrame, index: DigestIndex, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents whose text nobody before them had, with all their columns.

    The texts are added to the index first. Of equal texts the row with the
    smallest doc_id stays, and of rows that also share the doc_id, one.
    """
    rows = digests(docs, text, doc_id)
    index.add(rows)
    same = rows.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("rows_alike")).join(index.table(), "digest")
    same = same.withColumn("stays", F.col("doc_id").eqNullSafe(F.col("keep_id"))).withColumn("__row", F.struct("doc_id", "digest"))
    marked = docs.withColumn(
        "__row",
        F.struct(
            F.col(doc_id).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(normal_text(F.col(text)).cast("binary"), 256)).alias("digest"),
        ),
    )
    repeated = same.where("stays and rows_alike > 1").select("__row")
    left = marked.join(same.where("not stays or rows_alike > 1").select("__row"), "__row", "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(marked.join(repeated, "__row", "left_semi").dropDuplicates(["__row"]))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
