"""Odd lines in the parsers, stream jobs without input, and stream jobs called again."""

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions import ipv4_to_long, is_plain_decimal
from quarry.operators import enrich, ranks, search, staff
from quarry.plans import streams
from quarry.sources.topics import TOPIC_RECORD


def test_a_final_line_feed_spoils_numbers_and_addresses(spark):
    rows = spark.createDataFrame([("5", "1.2.3.4"), ("5\n", "1.2.3.4\n")], "n string, ip string")
    got = rows.select(is_plain_decimal("n").alias("n"), ipv4_to_long("ip").alias("ip")).collect()
    assert [tuple(r) for r in got] == [(True, 16909060), (False, None)]


def test_rule_numbers_beyond_their_range(spark):
    rule = "a|b|{}|{}|c|d|{}|f|g"
    lines = spark.createDataFrame(
        [(rule.format(9, "9" * 20, "far"),), (rule.format(16909060, 1 << 33, "north"),)], "line string"
    )
    assert [(r.reason) for r in enrich.ignored_rule_lines(lines).collect()] == ["bad_end"]
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.3",)], "ip string")
    located = enrich.locate_ip(rows, enrich.read_ip_ranges(lines)).collect()
    assert {r.ip: r.province for r in located} == {"1.2.3.4": "north", "1.2.3.3": "unknown"}


def test_json_lines_are_one_whole_object(spark):
    lines = ['{"name":"a"}', '{"name":"a"} more', '{"name":"a","name":"b"}', '{"name":"a"},{"name":"b"}', "[1]", "7", "", None]
    got = staff.classify_staff(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: r.accepted for r in got} == {x: i in (0, 2) for i, x in enumerate(lines)}


def test_people_who_differ_in_which_field_is_null_are_two_vertices(spark):
    people = spark.createDataFrame([("q", 30, None, None, None), ("q", None, 30, None, None)], staff.STAFF_SCHEMA)
    assert staff.vertex_table(people).select("id").distinct().count() == 2


def test_long_allow_lists_keep_the_column_order(spark):
    rows = spark.createDataFrame([(1, "a", "x")], "id int, city string, rest string")
    kept = search.filter_allowed(rows, {"city": ["a", *map(str, range(2000))]})
    assert kept.columns == rows.columns and kept.count() == 1


def test_rows_of_a_null_group_are_ranked(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "g string, v int")
    assert {(r.g, r.v, r["rank"]) for r in ranks.rank_within(rows, ["g"], "v").collect()} == {(None, 2, 1), (None, 1, 2), ("a", 5, 1)}


def _tables(spark, folder, words):
    """Topic tables made up for the test: word lines, and one click by a blocked user."""
    when = datetime.datetime(2025, 1, 1)
    lines = [("words", 0, i, when, None, value) for i, value in enumerate(words)]
    lines.append(("ad-clicks", 0, 0, when, None, "1 u1 ad web"))
    spark.createDataFrame(lines, TOPIC_RECORD).write.parquet(f"{folder}/line_topic.parquet")
    spark.createDataFrame([("u1", True)], "user_id string, blocked boolean").write.parquet(f"{folder}/blacklist.parquet")
    ranges = f'[{{"partition":0,"fromOffset":0,"untilOffset":{len(words)},"topic":"words"}}]'
    commits = spark.createDataFrame([(1, "a", 1, ranges, when)], "id bigint, word string, count bigint, offsets string, time timestamp_ntz")
    commits.write.parquet(f"{folder}/offset_commits.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_batch_counts, streams.stream_running_totals, streams.stream_running_counts, streams.stream_sliding_counts,
        streams.stream_hot_terms, streams.stream_drop_blacklisted, streams.word_counts_to_table,
    ],
)
def test_stream_jobs_without_anything_to_do_return_no_rows(spark, tmp_path, job):
    assert job(spark, _tables(spark, tmp_path, ["", None])).collect() == []


def test_a_running_count_called_again_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_RECORDS", 2)
    tables, folder = _tables(spark, tmp_path, ["a b", "a", "a", "b c"]), str(tmp_path / "job")
    expected = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1)]
    write, calls = streams.s_words.write_batch, []

    def fails_once(df, path, batch_id):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("stopped for the test")
        write(df, path, batch_id)

    monkeypatch.setattr(streams.s_words, "write_batch", fails_once)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.stream_running_counts(spark, tables, folder)
    for _ in range(2):
        rows = streams.stream_running_counts(spark, tables, folder).collect()
        assert sorted(tuple(r) for r in rows) == expected
    assert calls.count(0) == 2  # the first batch's output and totals, written once
