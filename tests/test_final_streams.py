"""Streams with copies far apart, slow partitions, text files, and topics that grow between two calls. All rows are made up."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.clicks import BILLABLE_CLICKS_BY_AD_SQL
from quarry.plans import streams
from quarry.sources.topics import read_landing, stage_replay
from quarry.streaming import clicks as s_clicks
from quarry.streaming import hot_terms
from quarry.streaming import words as s_words
from quarry.streaming.batches import latest_per_key, run_until_caught_up
from tests.compare import assert_same_rows

TOPIC = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value string"
START = datetime.datetime(2025, 1, 1)

CASES = [
    (streams.stream_hot_terms_final, hot_terms.STREAM_HOT_TERMS_FINAL_SQL),
    (streams.billable_clicks_stream, BILLABLE_CLICKS_BY_AD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql_over_several_batches(spark, sf_dir, duck, monkeypatch, job, sql):
    monkeypatch.setattr(streams, "BATCH_RECORDS", 1500)
    assert_same_rows([tuple(r) for r in job(spark, sf_dir).collect()], duck.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows([tuple(r) for r in job(spark, odd_dir).collect()], duck_odd.execute(sql).fetchall())


def _batches(spark, folder, batches):
    """A stream that delivers each list of rows as one micro-batch."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(f"{folder}/{i}")
        for file in (folder / str(i)).glob("*.parquet"):
            os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    return read_landing(spark, str(folder), 1)


def test_a_slow_partition_loses_nothing_and_windows_come_once(spark, tmp_path):
    row = lambda partition, offset, minutes, text: ("words", partition, offset, START + datetime.timedelta(minutes=minutes), None, text)
    stream = _batches(
        spark, tmp_path / "in",
        [
            [row(0, 0, 0, "a b"), row(0, 1, 300, "far")],  # partition 1 has sent nothing: no window is final
            [row(1, 0, 0, "b b"), row(1, 1, 90, "c"), row(1, 2, 29, "late"), row(1, 3, 31, "late but kept")],
            [row(1, 4, 200, None), row(0, 2, 239, "late"), row(0, 3, 241, "d")],
            [row(1, 5, 305, "e")],
        ],
    )
    out = str(tmp_path / "out")
    writer = hot_terms.final_hot_terms_writer(spark, stream, out, str(tmp_path / "state"), partitions=2)
    run_until_caught_up(writer, str(tmp_path / "checkpoint"))
    rows = spark.read.parquet(out).collect()
    minute = lambda r: int((r.window_end.replace(tzinfo=None) - START).total_seconds() // 60)
    assert {(r.batch_id, minute(r), r.position, r.word, r["count"]) for r in rows} == {
        (1, 0, 1, "b", 3), (1, 0, 2, "a", 1),
        (2, 31, 1, "but", 1), (2, 31, 2, "kept", 1), (2, 31, 3, "late", 1), (2, 90, 1, "c", 1),
    }
    assert len(rows) == 4 * 6
    # The counts handed on hold only windows that are still open.
    left = spark.read.parquet(str(tmp_path / "state" / "windows" / "1"))
    assert {r.word for r in left.collect()} == {"d", "far", "e"}


def test_copies_and_users_count_once_over_all_batches(spark, tmp_path):
    click = lambda offset, user, ad="ad1", day=0: ("ad-clicks", 0, offset, START + datetime.timedelta(days=day), None, f"1 {user} {ad} web")
    stream = _batches(
        spark, tmp_path / "in",
        [
            [click(5, "u1"), click(6, "u2"), click(6, "u2"), click(9, "u9")],
            [click(7, "u1"), click(8, "u3", day=1)],
            [click(5, "u1"), click(8, "u3", day=1), click(2, "u1"), click(10, "u9"), click(11, "u4", "ad2")],
        ],
    )
    reads = []

    def blacklist():
        reads.append(1)
        return spark.createDataFrame([("u9", len(reads) > 1), ("u9", None)], "user_id string, blocked boolean")

    out = str(tmp_path / "out")
    writer = s_clicks.billable_clicks_writer(spark, stream, blacklist, out, str(tmp_path / "state"))
    run_until_caught_up(writer, str(tmp_path / "checkpoint"))
    final = latest_per_key(spark.read.parquet(out), ["ad_id", "day"]).collect()
    first, second = START.date(), START.date() + datetime.timedelta(days=1)
    assert {(r.ad_id, r.day, r.clicks, r.users) for r in final} == {("ad1", first, 5, 3), ("ad1", second, 1, 1), ("ad2", first, 1, 1)}
    seen = spark.read.parquet(str(tmp_path / "state" / "offsets" / "0")).collect()
    assert sorted((r.from_offset, r.until_offset) for r in seen) == [(2, 3), (5, 12)]


def test_lines_of_text_files(spark, tmp_path):
    files, job = tmp_path / "files", str(tmp_path / "job")
    files.mkdir()
    (files / "a.txt").write_bytes("one two\rtwo\r\nthree  Two\n\n\ttab two".encode())
    count = lambda: {r.word: r["count"] for r in streams.text_word_counts(spark, str(files), job).collect()}
    assert count() == {"one": 1, "two": 3, "three": 1, "Two": 1, "\ttab": 1}
    (files / "b.txt").write_bytes("été one\n".encode())
    assert count() == {"one": 2, "two": 3, "three": 1, "Two": 1, "\ttab": 1, "été": 1}


def test_records_added_between_two_calls_are_read(spark, tmp_path):
    rows = [("words", p, o, START, None, f"w{p} x") for p in (0, 1) for o in range(6)]
    job = str(tmp_path / "job")

    def totals(upto):
        tables = tmp_path / f"tables{upto}"
        spark.createDataFrame([r for r in rows if r[2] < upto] + [("words", 9, 0, START, None, "new")] * (upto > 3), TOPIC).write.parquet(f"{tables}/line_topic.parquet")
        return {r.word: r["count"] for r in streams.stream_running_totals(spark, str(tables), job).collect()}

    assert totals(3) == {"w0": 3, "w1": 3, "x": 6}
    assert totals(6) == {"w0": 6, "w1": 6, "x": 12, "new": 1}


def test_slices_are_read_in_order_whatever_their_number(spark, tmp_path):
    rows = [("words", p, o, START, None, "x") for p in (0, 1) for o in range(40)]
    replay = stage_replay(spark.createDataFrame(rows, TOPIC).repartition(7), str(tmp_path / "landing"), batches=8)
    seen = []
    stream = read_landing(spark, replay.landing_dir, replay.files_per_slice)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, i: seen.append(sorted({r.offset for r in df.collect()}))), str(tmp_path / "c"))
    assert seen == [list(range(i, i + 5)) for i in range(0, 40, 5)]


def test_a_topic_of_some_ten_thousand_records_is_one_batch(spark, tmp_path):
    records = spark.range(60_000).selectExpr(
        "'words' topic", "0 partition", "id offset", "timestamp_ntz'2025-01-01' timestamp", "cast(null as binary) key", "'x' value"
    )
    records.write.parquet(f"{tmp_path}/line_topic.parquet")
    assert [tuple(r) for r in streams.stream_batch_counts(spark, str(tmp_path)).collect()] == [(0, "x", 60_000)]


def test_late_words_add_to_the_stored_counts_of_their_windows(spark, tmp_path):
    row = lambda offset, minutes, text: ("words", 0, offset, START + datetime.timedelta(minutes=minutes), None, text)
    stream = _batches(spark, tmp_path / "in", [[row(0, 0, "a a b")], [row(1, 600, "c")], [row(2, 0, "b b d"), row(3, 900, None)]])
    counts, hot = str(tmp_path / "counts"), str(tmp_path / "hot")
    run_until_caught_up(s_words.sliding_counts_writer(spark, stream, counts, hot, k=2), str(tmp_path / "checkpoint"))
    at_start = lambda path: spark.read.parquet(path).where(F.col("window_start") == F.lit(START)).collect()
    assert sorted((r.batch_id, r.word, r["count"]) for r in at_start(counts)) == [(0, "a", 2), (0, "b", 1), (2, "b", 3), (2, "d", 1)]
    assert sorted((r.batch_id, r.position, r.word, r["count"]) for r in at_start(hot)) == [
        (0, 1, "a", 2), (0, 2, "b", 1), (2, 1, "b", 3), (2, 2, "a", 2),
    ]
    # the stored counts are the only state
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_running_counts_of_one_frequent_word_are_written_by_several_tasks(spark, tmp_path):
    stream = _batches(spark, tmp_path / "in", [[("words", 0, 0, START, None, "a " * 1000)]])
    out = tmp_path / "out"
    writer = s_words.running_counts_snapshot_writer(spark, stream, str(out), str(tmp_path / "totals"), chunk=10)
    run_until_caught_up(writer, str(tmp_path / "checkpoint"))
    assert sorted(r.running_count for r in spark.read.parquet(str(out)).collect()) == list(range(1, 1001))
    assert len(list(out.glob("batch_id=0/*.parquet"))) > 1
