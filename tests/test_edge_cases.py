"""Small hand-made inputs for the decisions the jobs make on awkward rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions import ipv4_to_long, parse_ymd, tokens
from quarry.operators import clicks, enrich, keyed, offsets, orders, ranking, sales, search, staff, words


def test_sales_returns_net_off_and_orders_without_lines_do_not_count(spark):
    headers = spark.createDataFrame(
        [("SO1", "L1", "2025-1-5"), ("SO1", "L1", "2025-1-5"), ("SO2", "L1", "2025-01-06"), ("SO3", "L1", None)],
        "ordernumber string, locationid string, dateid string",
    )
    lines = spark.createDataFrame(
        [
            ("SO1", 0, "I1", 1, 10.0, 10.0),
            ("SO1", 1, "I2", 1, 5.0, 5.0),
            ("SO1", 2, "I1", -1, 10.0, -10.0),
            ("SO1", 2, "I1", -1, 10.0, -10.0),
            ("SO3", 0, "I1", 1, 7.0, 7.0),
            ("SO9", 0, "I1", 1, 7.0, 7.0),
        ],
        "ordernumber string, rownum int, itemid string, number int, price double, amount double",
    )
    calendar = spark.createDataFrame(
        [("2025-1-5", 202501, 2025), ("2025-1-6", 202501, 2025)], "dateid string, years int, theyear int"
    )
    rows = sales.sales_by_period(headers, lines, calendar).collect()
    assert [(r.period, r.total_orders, float(r.total_amount)) for r in rows] == [(202501, 1, 5.0)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-1-7", datetime.date(2025, 1, 7)),
        ("2025-01-07", datetime.date(2025, 1, 7)),
        ("2025/01/07", None),
        ("2025-2-30", None),
        (" 2025-1-7", None),
        ("2025-001-07", None),
        (None, None),
    ],
)
def test_parse_ymd(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_ymd("s").alias("d")).first().d == expected


def test_keyword_with_underscore_stays_whole(spark):
    lines = spark.createDataFrame(
        [
            ("2025-1-7,u1,a_b,harbourton,android,1.0",),
            ("2025-1-7,u1,a_b,harbourton,android,1.0",),
            ("2025-1-7,u2,a_b,harbourton,android,1.1",),
            ("2025-1-7,u3,a,harbourton,android,1.1",),
            ("2025-1-7,u4,a,Harbourton,android,1.1",),
            ("2025-1-7,u4,a,harbourton,Android,1.1",),
            ("2025-1-7,u4,a,harbourton,android, 1.2",),
        ],
        "line string",
    )
    uv = search.keyword_uv(search.filter_allowed(search.accepted_searches(lines)))
    assert sorted((r.keyword, r.uv) for r in uv.collect()) == [("a", 1), ("a_b", 2)]


def test_empty_allow_list_keeps_nothing(spark):
    lines = spark.createDataFrame([("2025-1-7,u1,k,harbourton,android,1.0",)], "line string")
    kept = search.filter_allowed(search.accepted_searches(lines), {"city": [], "platform": ["android"]})
    assert kept.count() == 0


def test_search_rejects_give_the_first_reason(spark):
    lines = spark.createDataFrame(
        [("2025-1-7,u1,k,c,p",), (",,k,c,p,v",), ("2025/1/7,u1,k,c,p,v",), ("",), (None,), ("2025-1-7,u1,k,c,p,v,extra",)],
        "line string",
    )
    got = sorted(
        (r.status, r.reason, r.version)
        for r in search.parse_search_log(lines).collect()
    )
    assert got == [
        ("ok", None, "v"),
        ("rejected", "bad_date", None),
        ("rejected", "empty_user", None),
        ("rejected", "too_few_fields", None),
        ("rejected", "too_few_fields", None),
        ("rejected", "too_few_fields", None),
    ]


def test_rank_orders_ascending_and_top_keeps_highest(spark):
    uv = spark.createDataFrame(
        [(datetime.date(2025, 1, 1), "x", 3), (datetime.date(2025, 1, 1), "y", 2), (datetime.date(2025, 1, 1), "z", 1)],
        "date date, keyword string, uv bigint",
    )
    assert [r.keyword for r in search.rank_keywords(uv).orderBy("rank").collect()] == ["z", "y", "x"]
    assert [r.keyword for r in search.top_keywords(uv, 2).orderBy("position").collect()] == ["x", "y"]


def test_three_rankings_on_ties(spark):
    counts = spark.createDataFrame([("s", "a", 5), ("s", "b", 5), ("s", "c", 2)], "subject string, teacher string, counts bigint")
    def ranks(df):
        return [r["rank"] for r in df.orderBy("teacher").collect()]
    assert ranks(ranking.dense_rank_in_group(counts)) == [1, 1, 2]
    assert ranks(ranking.rank_in_group(counts)) == [1, 1, 3]
    assert ranks(ranking.row_number_in_group(counts)) == [1, 2, 3]


def test_votes_parsing_keeps_case_and_drops_short_lines(spark):
    lines = spark.createDataFrame([("physics kel",), ("Physics kel",), ("physics kel extra",), ("physics",), ("physics  kel",), ("physics kel ",)], "line string")
    got = sorted(tuple(r) for r in ranking.pair_counts(ranking.parse_votes(lines)).collect())
    assert got == [("Physics", "kel", 1), ("physics", "kel", 3)]


def _order_records(spark, values):
    rows = [("order-log", 0, i, datetime.datetime(2025, 1, 1), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value string")


def test_order_lines_are_rejected_with_a_reason(spark):
    recs = _order_records(spark, ["u1 1.2.3.4 toys P 5", "u1 1.2.3.4 toys 5", "u1 1.2.3.4 toys P abc", "u1 1.2.3.4 toys P 12,50", None, "u1 1.2.3.4 toys P 5.5 extra"])
    assert sorted((r.offset, r.reason) for r in orders.order_log_rejects(recs).collect()) == [
        (1, "too_few_fields"), (2, "bad_amount"), (3, "bad_amount"), (4, "null_value")
    ]
    valid = orders.parse_order_log(recs)
    assert sorted((r.offset, str(r.amount)) for r in valid.collect()) == [(0, "5.00"), (5, "5.50")]


def test_archived_copies_count_once(spark):
    recs = _order_records(spark, ["u1 1.2.3.4 toys P 5"]).unionByName(_order_records(spark, ["u1 1.2.3.4 toys P 5"]))
    total = orders.total_volume(orders.parse_order_log(recs)).first()
    assert (total.orders, float(total.total_volume)) == (1, 5.0)


@pytest.mark.parametrize(
    "ip,num",
    [("1.2.3.4", 16909060), ("255.255.255.255", 4294967295), ("0.0.0.0", 0), ("1.2.3", None), ("1.2.3.260", None),
     ("abc", None), ("192.168.001.010", None), ("1.2.3.4.5", None), (None, None)],
)
def test_ipv4_to_long(spark, ip, num):
    assert spark.createDataFrame([(ip,)], "ip string").select(ipv4_to_long("ip").alias("n")).first().n == num


def test_range_lookup_ends_and_misses(spark):
    rules = enrich.parse_ip_rules(
        spark.createDataFrame(
            [("a|b|16909060|16909065|c|k|P1|x|isp",), ("a|b| 100 |200 |c|k|P2|x|isp",), ("a|b|x|5|c|k|P3",), ("a|b|1|2",)],
            "line string",
        )
    )
    assert sorted(tuple(r) for r in rules.collect()) == [(100, 200, "P2"), (16909060, 16909065, "P1")]
    rows = spark.createDataFrame([(ip,) for ip in ["1.2.3.4", "1.2.3.9", "1.2.3.10", "1.2.3", "1.2.3.260", "0.0.0.150"]], "ip string")
    got = {r.ip: r.province for r in enrich.locate_ip(rows, rules).collect()}
    assert got == {"1.2.3.4": "P1", "1.2.3.9": "P1", "1.2.3.10": "unknown", "1.2.3": "unknown", "1.2.3.260": "unknown", "0.0.0.150": "P2"}


def test_wide_rule_spanning_many_buckets(spark):
    rules = spark.createDataFrame([(0, 4294967295, "all")], "start_ip bigint, end_ip bigint, province string")
    rows = spark.createDataFrame([("255.255.255.255",), ("0.0.0.0",), ("128.0.0.1",)], "ip string")
    assert {r.province for r in enrich.locate_ip(rows, rules, shift=24).collect()} == {"all"}


def test_overlapping_rules_fail(spark):
    lines = spark.createDataFrame([("a|b|1|10|c|k|P1",), ("a|b|10|20|c|k|P2",)], "line string")
    with pytest.raises(ValueError):
        enrich.read_ip_ranges(lines)
    same = spark.createDataFrame([("a|b|1|10|c|k|P1",), ("x|y|1|10|c|k|P1",)], "line string")
    assert enrich.read_ip_ranges(same).count() == 1


def test_blacklist_true_blocks_false_and_null_do_not(spark):
    rows = [("ad-clicks", 0, i, datetime.datetime(2025, 1, 1), None, v) for i, v in enumerate(["1 u1 ad1 web", "1 u2 ad1 web", "1 u2 ad2 web", "1 u3 ad1 web", "1", " u1 x"])]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value string")
    bl = spark.createDataFrame([("u1", True), ("u1", False), ("u2", False), ("u3", None)], "user_id string, blocked boolean")
    kept = clicks.drop_blacklisted(recs, bl)
    assert sorted((r.offset, r.user_id or "") for r in kept.collect()) == [(1, "u2"), (2, "u2"), (3, "u3"), (4, "")]


def test_tokens_drop_empty_and_keep_tabs(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), (None,), ("x\ty Y",)], "v string")
    assert [r.t for r in df.select(tokens("v").alias("t")).collect()] == [["a", "b"], [], [], None, ["x\ty", "Y"]]


def test_top_words_ties_by_word(spark):
    lines = spark.createDataFrame([("b a c",), ("c b a d",)], "value string")
    assert [tuple(r) for r in words.top_words(words.word_count(lines), 3).collect()] == [(2, "a"), (2, "b"), (2, "c")]


def _writes(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, op string, key string, field string, value string, score double")


def test_lists_from_head_and_tail_pushes(spark):
    w = _writes(spark, [(1, "lpush", "l", None, "a", None), (2, "lpush", "l", None, "b", None), (3, "rpush", "l", None, "c", None), (4, "rpush", "l", None, "c", None)])
    assert [(r.position, r.value, r.length) for r in keyed.ordered_lists(w).orderBy("position").collect()] == [
        (0, "b", 4), (1, "a", 4), (2, "c", 4), (3, "c", 4)
    ]


def test_sets_last_write_wins_and_draws_are_repeatable(spark):
    w = _writes(spark, [(3, "srem", "s", None, "a", None), (1, "sadd", "s", None, "a", None), (2, "sadd", "s", None, "b", None),
                        (4, "sadd", "s", None, "c", None), (5, "sadd", "t", None, "b", None)])
    assert sorted(tuple(r) for r in keyed.set_members(w).collect()) == [("s", "b"), ("s", "c"), ("t", "b")]
    assert [r.member for r in keyed.set_difference(w, "s", "t").collect()] == ["c"]
    assert [r.member for r in keyed.set_intersection(w, "s", "t").collect()] == ["b"]
    d1 = sorted(tuple(r) for r in keyed.sample_members(w, n=1, seed="7").collect())
    d2 = sorted(tuple(r) for r in keyed.sample_members(w, n=1, seed="7").collect())
    assert d1 == d2 and sum(r[2] for r in d1 if r[0] == "s") == 1


def test_leaderboard_uses_last_score_and_ties_by_member_descending(spark):
    w = _writes(spark, [(1, "zadd", "lb", None, "a", 10.0), (2, "zadd", "lb", None, "b", 20.0), (3, "zadd", "lb", None, "a", 20.0),
                        (4, "zadd", "lb", None, "c", None), (5, "zadd", "lb", None, "d", 5.0)])
    got = [(r.position, r.member) for r in keyed.leaderboard_slice(w, 0, 1).orderBy("position").collect()]
    assert got == [(0, "b"), (1, "a")]
    assert keyed.score_range_count(w, 6, 20).first().members == 2


def test_latest_by_key_keeps_null_hash_field(spark):
    w = _writes(spark, [(1, "hset", "h", None, "x", None), (2, "hset", "h", None, "y", None), (3, "set", "k", None, "v", None), (4, "hset", "h", "f", "z", None)])
    assert sorted((r.op, r.key, r.field or "", r.value) for r in keyed.latest_by_key(w).collect()) == [
        ("hset", "h", "", "y"), ("hset", "h", "f", "z"), ("set", "k", "", "v")
    ]


def test_resume_keeps_hyphenated_topics_and_idle_partitions(spark):
    results = spark.createDataFrame(
        [
            (1, '[{"partition":0,"fromOffset":0,"untilOffset":3,"topic":"a-b"}]'),
            (2, '[{"partition":1,"fromOffset":0,"untilOffset":4,"topic":"a-b"}]'),
        ],
        "id bigint, offsets string",
    )
    got = sorted(tuple(r) for r in offsets.resume_offsets(results).collect())
    assert got == [("a-b", 0, 3), ("a-b", 1, 4)]
    assert [tuple(r) for r in offsets.resume_from_latest_row(results).collect()] == [("a-b", 1, 4)]


def test_staff_json_types_and_rejects(spark):
    # made-up employee lines for the test
    lines = spark.createDataFrame(
        [
            ('{"name": " Zoë", "age": 15, "depId": 2, "gender": "f", "salary": 10}',),
            ('{"name": "A", "age": "15", "depId": 2, "gender": "m", "badge": "B1"}',),
            ('{"name": 5, "age": 15.5, "depId": null}',),
            ('{"name": "Trunc", "age": 1',),
            ("",),
            ("[1, 2]",),
        ],
        "line string",
    )
    recs = [tuple(r) for r in staff.staff_records(lines).collect()]
    assert sorted(recs, key=str) == sorted(
        [(" Zoë", 15, 2, "f", 10), ("A", None, 2, "m", None), (None, None, None, None, None)], key=str
    )
    assert staff.staff_rejects(lines).count() == 3
    teens = staff.teen_members(staff.staff_records(lines)).collect()
    assert [(r.name, r.label) for r in teens] == [(" Zoë", "name: Zoë")]
    maps = staff.rows_to_map(staff.teen_members(staff.staff_records(lines)), ["name", "age"]).collect()
    assert maps[0]["values"] == {"name": " Zoë", "age": "15"}


def test_positions_match_a_plain_row_number_across_many_buckets(spark):
    from pyspark.sql import Window

    from quarry.operators.positions import positions_within_groups

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 100003).alias("k")
    )
    got = positions_within_groups(df, ["g"], "k", "pos", "n", width=64)
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).cast("int"))
    assert sorted((r.g, r.k, r.pos) for r in got.collect()) == sorted((r.g, r.k, r.pos) for r in want.collect())
    assert {r.n for r in got.where("g = '0'").collect()} == {1667}


def test_lists_with_negative_and_large_sequence_numbers(spark):
    w = _writes(spark, [(-5, "rpush", "l", None, "x", None), (0, "lpush", "l", None, "y", None), (1 << 40, "lpush", "l", None, "z", None)])
    assert [(r.position, r.value) for r in keyed.ordered_lists(w, width=4).orderBy("position").collect()] == [
        (0, "z"), (1, "y"), (2, "x")
    ]


def test_read_delimited_binds_types_by_position(spark):
    from pyspark.sql import types as T

    from quarry.sources.text import read_delimited, read_named_columns

    lines = spark.createDataFrame([("alice| 13 |x|extra",), ("bob|n/a",), ("",)], "line string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    got = [tuple(r) for r in read_delimited(lines, schema, "|").collect()]
    assert got == [("alice", 13, 4), ("bob", None, 2), ("", None, 1)]
    named = read_named_columns(lines, ["a", "b"], "|").collect()
    assert [tuple(r) for r in named] == [("alice", "13"), ("bob", "n/a"), ("", None)]


class _FakeStore:
    """An in-memory stand-in for a Redis-style client, made up for the test."""

    def __init__(self):
        self.values, self.hashes, self.zsets = {}, {}, {}

    def set(self, k, v):
        self.values[k] = v

    def hset(self, k, f, v):
        self.hashes.setdefault(k, {})[f] = v

    def zadd(self, k, mapping):
        self.zsets.setdefault(k, {}).update(mapping)


def test_metric_commands_are_absolute_and_idempotent(spark):
    from quarry.sources.kvstore import metric_commands, send_commands

    metrics = spark.createDataFrame(
        [("total", "all", 3, 30.5), ("category", "toys", 2, 20.0), ("province", "unknown", 1, 10.5)],
        "metric string, name string, orders bigint, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rows = metric_commands(metrics).collect()
    store = _FakeStore()
    assert send_commands(rows, store) == 6
    send_commands(rows, store)
    assert store.values == {"orders:total_orders": "3", "orders:total_volume": "30.50"}
    assert store.hashes["orders:category_orders"] == {"toys": "2"}
    assert store.zsets["orders:category_volume"] == {"toys": 20.0}
    assert store.hashes["orders:province_volume"] == {"unknown": "10.50"}


def test_tokens_keeping_empty_follow_jvm_split(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("a",)], "v string")
    got = [r.t for r in df.select(tokens("v", keep_empty=True).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a"]]


def test_long_allow_list_uses_a_semi_join(spark):
    lines = spark.createDataFrame(
        [("2025-1-7,u1,k,harbourton,android,1.0",), ("2025-1-7,u2,k,elsewhere,android,1.0",)], "line string"
    )
    cities = ["harbourton"] + [f"c{i}" for i in range(2000)]
    kept = search.filter_allowed(search.accepted_searches(lines), {"city": cities, "platform": ["android"]})
    assert [r.user_id for r in kept.collect()] == ["u1"]


def test_list_range_counts_negative_positions_from_the_tail(spark):
    w = _writes(spark, [(i, "rpush", "l", None, v, None) for i, v in enumerate("abcde")])
    lists = keyed.ordered_lists(w)
    assert [r.value for r in keyed.list_range(lists, 1, -2).orderBy("position").collect()] == ["b", "c", "d"]


def test_broadcast_only_below_both_bounds(spark):
    from quarry.operators.joins import broadcast_if_small

    def hinted(df):
        import io, contextlib

        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(True)
        return "broadcast" in out.getvalue().lower()

    small = spark.range(10).select(F.col("id").cast("string").alias("s"))
    assert hinted(broadcast_if_small(small, max_rows=10, max_bytes=100))
    assert not hinted(broadcast_if_small(small, max_rows=9))
    assert not hinted(broadcast_if_small(small, max_rows=10, max_bytes=5))


def test_json_files_and_line_streams(spark, tmp_path):
    from pyspark.sql import types as T

    from quarry.sources.text import read_json_as, read_line_stream
    from quarry.streaming.batches import run_until_caught_up, write_batch

    folder = tmp_path / "json"
    folder.mkdir()
    # made-up employee lines for the test
    (folder / "a.json").write_text('{"name": "A", "age": 3}\nnot json\n{"name": "B", "age": "4"}\n', encoding="utf-8")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])
    accepted, rejected = read_json_as(spark, str(folder), schema)
    assert sorted(tuple(r) for r in accepted.collect()) == [("A", 3), ("B", None)]
    assert [r.line for r in rejected.collect()] == ["not json"]

    out = str(tmp_path / "lines")
    stream = read_line_stream(spark, str(folder), files_per_trigger=1)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, i: write_batch(df, out, i)), str(tmp_path / "ck"))
    assert spark.read.parquet(out).count() == 3


def test_checkpoint_root_comes_from_the_session(spark):
    from quarry.session import checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert scratch_path(spark, "x").startswith(root + "/x-")


def test_lookups_by_table_of_keys_and_hash_fields(spark):
    w = _writes(spark, [(1, "set", "a", None, "1", None), (2, "set", "a", None, "2", None),
                        (3, "hset", "h", "f", "x", None), (4, "hset", "h", "g", "y", None), (5, "hset", "h", "f", "z", None)])
    wanted = spark.createDataFrame([("a",), ("missing",)], "key string")
    assert sorted((r.key, r.value or "") for r in keyed.lookup_table(w, wanted).collect()) == [("a", "2"), ("missing", "")]
    fields = spark.createDataFrame([("h", "f"), ("h", "nope"), ("h", None)], "key string, field string")
    got = sorted((r.key, r.field or "", r.value or "") for r in keyed.lookup_hash_fields(w, fields).collect())
    assert got == [("h", "f", "z"), ("h", "f", "z"), ("h", "g", "y"), ("h", "nope", "")]


def test_scale_settings_size_partitions_from_input():
    from quarry.session import PARTITION_BYTES, scale_settings

    big = scale_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // PARTITION_BYTES
    small = scale_settings(10 * 2**20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_sales_at_any_calendar_grain(spark, sf_dir):
    from quarry.sources.tables import load

    h, l, c = (load(spark, sf_dir, t) for t in ("order_headers", "order_lines", "calendar_days"))
    by_month = sorted(tuple(r) for r in sales.sales_by_period(h, l, c).collect())
    generic = sorted(tuple(r) for r in sales.sales_by_calendar(h, l, c, ["years"]).collect())
    assert generic == by_month
    quarters = sales.sales_by_calendar(h, l, c, ["theyear", "quarter"]).collect()
    assert sum(r.total_orders for r in quarters) == sum(r[1] for r in by_month)
