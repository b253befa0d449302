"""Topic records: archived copies, live Kafka subscriptions and replays of an archive.

A topic record has the Kafka source's columns ``topic, partition, offset,
timestamp, key, value``. Archives may hold the same record more than once;
``(topic, partition, offset)`` identifies a record.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
    ]
)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: archived copies share topic, partition and offset."""
    return records.dropDuplicates(RECORD_KEY)


def topic_records(records: DataFrame, topic: str | None) -> DataFrame:
    """The distinct records of one topic (all topics when ``topic`` is None)."""
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return distinct_records(records)


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics as a stream; values decoded as UTF-8 text, keys left binary.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON of
    per-partition offsets (see ``quarry.operators.offsets.starting_offsets_json``).
    It applies only to the first start of a checkpoint; afterwards the
    checkpoint owns the position.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "key",
        F.col("value").cast("string").alias("value"),
    )


class Replay(NamedTuple):
    """A staged replay: the landing folder, the most files in one slice and the bytes of all slices in the folder."""

    landing_dir: str
    files_per_slice: int
    total_bytes: int


# Milliseconds between the times given to the files of two slices.
SLICE_TIME_STEP = 10
# Size of the row groups in a slice's files: tasks share a file by row groups.
ROW_GROUP_BYTES = 4 << 20


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's file system of a folder and a function that makes its paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _files(fs, folder) -> Iterator:
    """Data files below a folder."""
    found = fs.listFiles(folder, True)
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            yield status


def _beyond(records: DataFrame, landing_dir: str) -> DataFrame:
    """Records behind the highest offset that the landing folder holds of their topic partition."""
    staged = records.sparkSession.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(landing_dir)
    reached = staged.groupBy("topic", "partition").agg(F.max("offset").alias("_reached"))
    return records.join(F.broadcast(reached), ["topic", "partition"], "left").where(
        "_reached is null or offset > _reached"
    ).drop("_reached")


def stage_replay(
    records: DataFrame, landing_dir: str, batches: int | None = None, batch_records: int = 25_000, files_per_slice: int = 1, copies: bool = False
) -> Replay:
    """Add archived records to ``landing_dir`` as ordered slices, for a stream to read one by one.

    Slice ``i`` holds, for every topic partition, the i-th share of its offset
    range, so replaying the slices in order feeds a stream the way the topic
    delivered it. Their number is ``batches``, or follows from ``batch_records``.
    Each record lands once, unless ``copies`` are wanted. Called again, it adds
    only records behind the offsets that are in the folder already.

    All slices are written by one job, ``files_per_slice`` files each. A file
    stream takes files by their times, so these are then set in slice order, and
    the finished load moves into the landing folder as a whole: an interrupted
    call leaves nothing there. The file system must keep times that are set,
    as HDFS and local disks do.
    """
    spark = records.sparkSession
    fs, path = _file_system(spark, landing_dir)
    landing = path(landing_dir)
    fs.mkdirs(landing)
    earlier = list(_files(fs, landing))
    if earlier:
        records = _beyond(records, landing_dir)
    if not copies:
        records = distinct_records(records)
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    # One row per topic partition.
    bounds = materialize(bounds)
    if batches is None:
        batches = max(1, -(-(bounds.agg(F.sum("_n")).first()[0] or 0) // batch_records))
    share = (F.col("offset") - F.col("_lo")) * F.lit(batches) / (F.col("_hi") - F.col("_lo") + 1)
    sliced = records.join(F.broadcast(bounds.drop("_n")), ["topic", "partition"]).select(
        *TOPIC_RECORD.fieldNames(), F.least(F.lit(batches - 1), share.cast("int")).alias("slice")
    )
    load = f"{landing_dir.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    spread = F.pmod(F.col("offset"), F.lit(files_per_slice))
    sliced.repartition("slice", spread).write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("slice").parquet(load)
    written = sorted((int(s.getPath().getParent().getName().removeprefix("slice=")), s.getPath().getName(), s) for s in _files(fs, path(load)))
    first = max([int(time.time() * 1000), *(s.getModificationTime() + SLICE_TIME_STEP for s in earlier)])
    for number, _, status in written:
        fs.setTimes(status.getPath(), first + number * SLICE_TIME_STEP, -1)
    if written:
        fs.rename(path(load), path(f"{landing_dir}/load-{first}"))
    in_slice = Counter(number for number, *_ in written)
    total = sum(s.getLen() for s in earlier) + sum(s.getLen() for *_, s in written)
    return Replay(landing_dir, max(in_slice.values(), default=files_per_slice), total)


def read_landing(spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """Stream topic records from a landing folder, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(TOPIC_RECORD)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
