"""Streaming jobs over replays of the archived topics: final results against SQL,
per-batch behaviour and recovery after a crash."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.words import word_count
from quarry.plans import streams
from quarry.sources.topics import read_landing, stage_replay
from quarry.streaming import clicks as s_clicks
from quarry.streaming import orders as s_orders
from quarry.streaming import word_sink
from quarry.streaming import words as s_words
from quarry.streaming.batches import run_until_caught_up
from tests.compare import assert_same_rows

CASES = [
    (streams.stream_running_totals, s_words.STREAM_RUNNING_TOTALS_SQL),
    (streams.stream_running_counts, s_words.STREAM_RUNNING_COUNTS_SQL),
    (streams.stream_sliding_counts, s_words.STREAM_SLIDING_COUNTS_SQL),
    (streams.stream_hot_terms, s_words.STREAM_HOT_TERMS_SQL),
    (streams.stream_drop_blacklisted, s_clicks.STREAM_DROP_BLACKLISTED_SQL),
    (streams.order_stream_metrics, s_orders.ORDER_STREAM_METRICS_SQL),
    (streams.word_counts_to_table, word_sink.WORD_COUNTS_TO_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, sf_dir, duck, job, sql):
    result = job(spark, sf_dir)
    assert_same_rows([tuple(r) for r in result.collect()], duck.execute(sql).fetchall())


def test_batch_counts_add_up_to_the_whole_count(spark, sf_dir, duck, monkeypatch):
    # few records per batch, so that this small topic has several
    monkeypatch.setattr("quarry.plans.streams.BATCH_RECORDS", 500)
    per_batch = streams.stream_batch_counts(spark, sf_dir)
    assert per_batch.select("batch_id").distinct().count() > 1
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    assert_same_rows([tuple(r) for r in summed.collect()], duck.execute(s_words.STREAM_RUNNING_TOTALS_SQL).fetchall())


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value string"
    )


def _ts(s):
    import datetime

    return datetime.datetime.fromisoformat(s)


def test_counting_streams_emit_per_batch_running_and_per_record(spark, tmp_path):
    # three batches a b a | b c | a, one slice each
    rows = [
        ("w", 0, 10, _ts("2025-01-01 00:00:01"), None, "a b a"),
        ("w", 0, 11, _ts("2025-01-01 00:00:02"), None, "b c"),
        ("w", 0, 12, _ts("2025-01-01 00:00:03"), None, "a"),
    ]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 3, files_per_slice=1)
    stream = read_landing(spark, landing, 1)

    out = str(tmp_path / "batch")
    run_until_caught_up(s_words.batch_counts_writer(stream, out, topic=None), str(tmp_path / "ck1"))
    got = sorted((r.batch_id, r.word, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)]

    out = str(tmp_path / "totals")
    run_until_caught_up(s_words.running_totals_writer(stream, out, topic=None), str(tmp_path / "ck2"))
    got = sorted((r.batch_id, r.word, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 2), (1, "b", 2), (1, "c", 1), (2, "a", 3), (2, "b", 2), (2, "c", 1)]

    out = str(tmp_path / "running")
    run_until_caught_up(s_words.running_counts_writer(stream, out, topic=None), str(tmp_path / "ck3"))
    got = sorted((r.batch_id, r.word, r.running_count) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 1), (0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "a", 3)]


def test_sliding_windows_of_one_event(spark, tmp_path):
    rows = [("w", 0, 0, _ts("2025-01-01 00:00:12"), None, "x")]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 1, files_per_slice=1)
    out = str(tmp_path / "counts")
    writer = s_words.sliding_counts_writer(spark, read_landing(spark, landing, 1), out, str(tmp_path / "hot"), topic=None)
    run_until_caught_up(writer, str(tmp_path / "ck"))
    starts = sorted(r.window_start.second + 60 * r.window_start.minute for r in spark.read.parquet(out).collect())
    # windows start at -5 s (23:59:55 the day before), 0, 5 and 10 s
    assert starts == [0, 5, 10, 59 * 60 + 55]


def test_blacklist_changes_apply_to_later_batches(spark, tmp_path):
    rows = [
        ("ad-clicks", 0, 0, _ts("2025-01-01 00:00:01"), None, "1 u1 ad1 web"),
        ("ad-clicks", 0, 1, _ts("2025-01-01 00:00:02"), None, "2 u1 ad1 web"),
    ]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 2, files_per_slice=1)
    state = {"calls": 0}

    def read_blacklist():
        state["calls"] += 1
        blocked = state["calls"] > 1
        return spark.createDataFrame([("u1", blocked)], "user_id string, blocked boolean")

    out = str(tmp_path / "out")
    writer = s_clicks.drop_blacklisted_writer(read_landing(spark, landing, 1), read_blacklist, out)
    run_until_caught_up(writer, str(tmp_path / "ck"))
    assert [r.offset for r in spark.read.parquet(out).collect()] == [0]


def test_order_metrics_survive_a_crash_and_restart(spark, sf_dir, tmp_path):
    from quarry.operators.enrich import read_ip_ranges
    from quarry.sources.tables import load

    rules = read_ip_ranges(load(spark, sf_dir, "ip_rules"))
    topic = load(spark, sf_dir, "order_topic")
    landing = str(tmp_path / "landing")
    stage_replay(topic, landing, 4)

    clean = str(tmp_path / "clean")
    run_until_caught_up(
        s_orders.order_metrics_writer(spark, read_landing(spark, landing, 2), rules, clean), str(tmp_path / "ck_clean")
    )

    crashed = {"done": False}

    def publish_then_crash(changed, batch_id):
        changed.count()
        if not crashed["done"]:
            crashed["done"] = True
            raise RuntimeError("simulated crash after the batch was stored")

    broken = str(tmp_path / "broken")
    with pytest.raises(Exception):
        run_until_caught_up(
            s_orders.order_metrics_writer(spark, read_landing(spark, landing, 2), rules, broken, publish_then_crash),
            str(tmp_path / "ck_broken"),
        )
    run_until_caught_up(
        s_orders.order_metrics_writer(spark, read_landing(spark, landing, 2), rules, broken, publish_then_crash),
        str(tmp_path / "ck_broken"),
    )
    expected = [tuple(r) for r in s_orders.final_metrics(spark, clean).collect()]
    assert_same_rows([tuple(r) for r in s_orders.final_metrics(spark, broken).collect()], expected)


def test_word_sink_stores_each_batch_once_with_its_offsets(spark, tmp_path):
    rows = [
        ("words", 0, 5, _ts("2025-01-01 00:00:01"), None, "a b"),
        ("words", 0, 6, _ts("2025-01-01 00:00:02"), None, "a"),
        ("words", 1, 0, _ts("2025-01-01 00:00:02"), None, "c"),
    ]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 1, files_per_slice=1)
    out = str(tmp_path / "out")
    ck = str(tmp_path / "ck")
    run_until_caught_up(word_sink.word_counts_writer(read_landing(spark, landing, 1), out), ck)
    run_until_caught_up(word_sink.word_counts_writer(read_landing(spark, landing, 1), out), ck)
    stored = spark.read.parquet(out).collect()
    assert sorted((r.word, r["count"]) for r in stored) == [("a", 2), ("b", 1), ("c", 1)]
    import json

    ranges = json.loads(stored[0].offsets)
    assert sorted((x["partition"], x["fromOffset"], x["untilOffset"]) for x in ranges) == [(0, 5, 7), (1, 0, 1)]
    assert sorted((r.word, r["count"]) for r in word_sink.stored_word_counts(spark, out).collect()) == sorted(
        (r.word, r["count"]) for r in word_count(_records(spark, rows)).collect()
    )


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_stream_totals_equal_batch_totals_for_any_batching(spark, tmp_path, slices):
    import random

    rnd = random.Random(slices)
    vocab = ["a", "B", "b", "é", "x\ty", "", " "]
    rows = []
    for i in range(60):
        line = " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6)))
        rows.append(("words", i % 3, 100 + i, _ts("2025-01-01 00:00:00"), None, line if i % 11 else None))
    records = _records(spark, rows + rows[:7])  # archived copies of a few records
    landing = str(tmp_path / "landing")
    stage_replay(records, landing, slices, files_per_slice=1)
    out = str(tmp_path / "totals")
    run_until_caught_up(s_words.running_totals_writer(read_landing(spark, landing, 1), out, topic=None), str(tmp_path / "ck"))
    snapshots = spark.read.parquet(out)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    got = sorted((r.word, r["count"]) for r in snapshots.where(F.col("batch_id") == last).collect())
    want = sorted((r.word, r["count"]) for r in word_count(_records(spark, rows)).collect())
    assert got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_running_totals, s_words.STREAM_RUNNING_TOTALS_SQL),
        (streams.stream_running_counts, s_words.STREAM_RUNNING_COUNTS_SQL),
        (streams.stream_sliding_counts, s_words.STREAM_SLIDING_COUNTS_SQL),
        (streams.stream_hot_terms, s_words.STREAM_HOT_TERMS_SQL),
        (streams.stream_drop_blacklisted, s_clicks.STREAM_DROP_BLACKLISTED_SQL),
        (streams.order_stream_metrics, s_orders.ORDER_STREAM_METRICS_SQL),
        (streams.word_counts_to_table, word_sink.WORD_COUNTS_TO_TABLE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_final_result_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    result = job(spark, odd_dir)
    assert_same_rows([tuple(r) for r in result.collect()], duck_odd.execute(sql).fetchall())


def test_word_sink_crash_after_store_then_restart_stores_each_batch_once(spark, tmp_path):
    rows = [("words", 0, i, _ts("2025-01-01 00:00:01"), None, f"w{i % 3} x") for i in range(9)]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 3, files_per_slice=1)
    out = str(tmp_path / "out")
    ck = str(tmp_path / "ck")
    crashed = []

    def crash_once(batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated crash after batch 1 was stored")

    with pytest.raises(Exception):
        run_until_caught_up(word_sink.word_counts_writer(read_landing(spark, landing, 1), out, crash_once), ck)
    run_until_caught_up(word_sink.word_counts_writer(read_landing(spark, landing, 1), out, crash_once), ck)
    stored = spark.read.parquet(out)
    assert sorted(r.batch_id for r in stored.select("batch_id").distinct().collect()) == [0, 1, 2]
    totals = sorted((r.word, r["count"]) for r in word_sink.stored_word_counts(spark, out).collect())
    assert totals == [("w0", 3), ("w1", 3), ("w2", 3), ("x", 9)]


def test_sliding_counts_with_a_watermark_emit_final_windows_once(spark, tmp_path):
    rows = [
        ("w", 0, 0, _ts("2025-01-01 00:00:01"), None, "a b"),
        ("w", 0, 1, _ts("2025-01-01 00:00:07"), None, "a"),
        ("w", 0, 2, _ts("2025-01-01 00:10:00"), None, "c"),
    ]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 3, files_per_slice=1)
    counts, hot = str(tmp_path / "counts"), str(tmp_path / "hot")
    writer = s_words.sliding_counts_writer(
        spark, read_landing(spark, landing, 1), counts, hot, watermark="1 minute", topic=None
    )
    run_until_caught_up(writer, str(tmp_path / "ck"))
    got = spark.read.parquet(counts)
    # windows up to 00:00:25 are final once the watermark passes them; each is stored once
    assert got.groupBy("window_start", "word").count().where("count > 1").count() == 0
    first = {(r.window_start.second, r.word): r["count"] for r in got.where("window_start < '2025-01-01 00:01:00'").collect()}
    assert first[(0, "a")] == 2 and first[(0, "b")] == 1 and first[(5, "a")] == 1 and (5, "b") not in first


def test_snapshot_running_counts_match_the_state_store_version(spark, tmp_path):
    rows = [
        ("w", 0, 10, _ts("2025-01-01 00:00:01"), None, "a b a"),
        ("w", 0, 11, _ts("2025-01-01 00:00:02"), None, "b c " + "a " * 7),
        ("w", 0, 12, _ts("2025-01-01 00:00:03"), None, "a"),
    ]
    landing = str(tmp_path / "landing")
    stage_replay(_records(spark, rows), landing, 3, files_per_slice=1)
    out = str(tmp_path / "snap")
    writer = s_words.running_counts_snapshot_writer(
        spark, read_landing(spark, landing, 1), out, str(tmp_path / "totals"), topic=None, chunk=3
    )
    run_until_caught_up(writer, str(tmp_path / "ck"))
    got = sorted((r.batch_id, r.word, r.running_count) for r in spark.read.parquet(out).collect())
    want = [(0, "a", 1), (0, "a", 2), (0, "b", 1)]
    want += [(1, "a", i) for i in range(3, 10)] + [(1, "b", 2), (1, "c", 1)]
    want += [(2, "a", 10)]
    assert got == sorted(want)


def test_snapshot_running_counts_over_the_words_topic_match_sql(spark, sf_dir, duck, tmp_path):
    from quarry.sources.tables import load

    words = load(spark, sf_dir, "line_topic").where("topic = 'words'")
    replay = stage_replay(words, str(tmp_path / "landing"), 3)
    out = str(tmp_path / "out")
    writer = s_words.running_counts_snapshot_writer(
        spark, read_landing(spark, replay.landing_dir, replay.files_per_slice), out, str(tmp_path / "totals"), chunk=64
    )
    run_until_caught_up(writer, str(tmp_path / "ck"))
    got = [tuple(r) for r in spark.read.parquet(out).select("word", "running_count").collect()]
    assert_same_rows(got, duck.execute(s_words.STREAM_RUNNING_COUNTS_SQL).fetchall())


def test_recorded_store_writes_replay_to_the_final_metrics(spark, sf_dir, tmp_path):
    from quarry.operators.enrich import read_ip_ranges
    from quarry.sources.kvstore import metric_commands, record_store_writes
    from quarry.sources.tables import load
    from quarry.streaming.batches import latest_per_key

    rules = read_ip_ranges(load(spark, sf_dir, "ip_rules"))
    replay = stage_replay(load(spark, sf_dir, "order_topic"), str(tmp_path / "landing"), 3)
    out = str(tmp_path / "out")
    writer = s_orders.order_metrics_writer(
        spark, read_landing(spark, replay.landing_dir, replay.files_per_slice), rules, out,
        publish=record_store_writes(str(tmp_path / "store")),
    )
    run_until_caught_up(writer, str(tmp_path / "ck"))
    sent = spark.read.parquet(str(tmp_path / "store")).withColumn("field", F.coalesce("field", F.lit("")))
    store = latest_per_key(sent, ["command", "key", "field"]).select("command", "key", "field", "value")
    final = metric_commands(s_orders.final_metrics(spark, out)).withColumn("field", F.coalesce("field", F.lit("")))
    assert_same_rows([tuple(r) for r in store.collect()], [tuple(r) for r in final.collect()])
