"""Reports on skewed and odd rows, made up for the tests, against plain versions."""

import datetime
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import attribution, baskets, recount, running, users
from quarry.plans import sales as p_sales
from quarry.sources.tables import load

START = datetime.datetime(2025, 1, 1)
TOPIC = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value string"


def test_orders_of_one_busy_buyer_go_to_the_last_click(spark):
    draw = random.Random(2)
    # Few distinct times, so that clicks and orders often share one.
    time = lambda: START + datetime.timedelta(minutes=30 * draw.randint(0, 200))
    user = lambda: draw.choice(["busy"] * 8 + ["u1", "u2", ""])
    clicks = [(user(), time(), i % 3, i, f"ad{draw.randint(0, 5)}") for i in range(150)]
    orders = [(user(), time(), draw.randint(1, 500)) for _ in range(600)] + [("busy", START - datetime.timedelta(days=9), 7), ("stranger", START, 7)]
    expected = {ad: [n, 0, 0] for ad, n in Counter(c[4] for c in clicks).items()}
    for buyer, at, cents in orders:
        before = [c[1:] for c in clicks if c[0] == buyer and c[1] <= at]
        if before:
            expected[max(before)[3]][1] += 1
            expected[max(before)[3]][2] += cents
    got = attribution.ad_sales(
        spark.createDataFrame(clicks, "user_id string, timestamp timestamp_ntz, partition int, offset bigint, ad_id string"),
        spark.createDataFrame(orders, "user_id string, timestamp timestamp_ntz, cents int").withColumn("amount", (F.col("cents") / 100).cast("decimal(18,2)")),
    ).collect()
    assert {r.ad_id: [r.clicks, r.orders, int(r.amount * 100)] for r in got} == expected


def test_running_maximum_is_carried_over_buckets(spark):
    rows = [(k, i, (i * 7 % 11) if i % 4 == 1 else None) for k in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, i int, m int")
    got = running.running_max(df, ["k"], ["i"], F.expr("i div 3"), "m", "top").collect()
    want = {(k, i): max((m for kk, ii, m in rows if kk == k and ii <= i and m is not None), default=None) for k, i, _ in rows}
    assert {(r.k, r.i): r.top for r in got} == want


def test_overlapping_ranges_count_a_record_once_per_batch(spark):
    one = '[{"partition":0,"fromOffset":-5,"untilOffset":4,"topic":"w"},{"partition":0,"fromOffset":2,"untilOffset":900000000000,"topic":"w"},{"partition":1,"fromOffset":3,"untilOffset":3,"topic":"w"}]'
    two = '[{"partition":0,"fromOffset":5,"untilOffset":7,"topic":"w"},{"partition":7,"fromOffset":0,"untilOffset":9,"topic":"w"}]'
    results = spark.createDataFrame([(9, one), (4, one), (5, two), (6, "not json"), (7, '{"partition":0,"fromOffset":0,"untilOffset":9,"topic":"w"}'), (8, "[]")], "id bigint, offsets string")
    rows = [("w", p, o, START, None, f"p{p} x" if o % 5 else None) for p in (0, 1) for o in range(10)]
    records = spark.createDataFrame(rows + rows[:8], TOPIC)
    got = recount.rebuild_committed_counts(results, records, stretch=3).collect()
    assert sorted(map(tuple, got)) == [(4, "p0", 8), (4, "x", 8), (5, "p0", 1), (5, "x", 1)]


def test_ranges_merge_where_they_touch(spark):
    ranges = spark.createDataFrame([("a", 0, 3), ("a", 3, 5), ("a", 1, 2), ("a", 7, 9), ("a", 8, 8), ("b", 2, 4)], "k string, s bigint, u bigint")
    assert sorted(map(tuple, recount.merge_ranges(ranges, ["k"], "s", "u").collect())) == [("a", 0, 5), ("a", 7, 9), ("b", 2, 4)]


def test_pairs_of_a_very_large_order(spark):
    draw = random.Random(1)
    lines = [("big", f"i{i}", 1) for i in range(60)] + [("big", "i3", 2), ("big", "gone", -1), ("gone", "i1", 0)]
    lines += [(f"o{n}", f"i{draw.randint(0, 70)}", 1) for n in range(40) for _ in range(4)]
    held = {}
    for order, item, number in lines:
        if number > 0:
            held.setdefault(order, set()).add(item)
    alone = Counter(i for items in held.values() for i in items)
    pairs = Counter((a, b) for items in held.values() for a in items for b in items if a < b)
    got = baskets.items_bought_together(spark.createDataFrame(lines, "ordernumber string, itemid string, number int"), tile_items=7).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, n, alone[a], alone[b]) for (a, b), n in pairs.items())


def test_buyers_who_return_weeks_later(spark):
    day = lambda n: START + datetime.timedelta(days=n)
    # 2025-01-01 is a Wednesday; its week starts on 2024-12-30.
    orders = [("a", day(0)), ("a", day(4)), ("a", day(5)), ("b", day(4)), ("b", day(30)), ("c", day(5)), ("", day(0))]
    got = users.buyer_retention(spark.createDataFrame(orders + orders, "user_id string, timestamp timestamp_ntz")).collect()
    first, second = datetime.date(2024, 12, 30), datetime.date(2025, 1, 6)
    assert sorted(map(tuple, got)) == [(first, 0, 2, 2), (first, 1, 1, 2), (first, 4, 1, 2), (second, 0, 1, 1)]


def test_sales_inputs_as_comma_separated_text(spark, sf_dir, tmp_path):
    for name in ("order_headers", "order_lines", "calendar_days"):
        table = load(spark, sf_dir, name)
        table.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns])).write.text(str(tmp_path / name))
    text = p_sales.sales_highlights(spark, str(tmp_path), delimited=True)
    assert sorted(map(tuple, text.collect())) == sorted(map(tuple, p_sales.sales_highlights(spark, sf_dir).collect()))


def test_reports_without_rows(spark):
    none = spark.createDataFrame([], TOPIC)
    lines = spark.createDataFrame([], "line string")
    assert users.user_activity(lines, none, none).collect() == []
    assert baskets.items_bought_together(spark.createDataFrame([], "ordernumber string, itemid string, number int")).collect() == []
    assert recount.rebuild_committed_counts(spark.createDataFrame([], "id bigint, offsets string"), none).collect() == []
    clicks = attribution.billable_clicks(none, spark.createDataFrame([], "user_id string, blocked boolean"))
    assert attribution.ad_sales(clicks, attribution.valid_orders(none, ["timestamp", "user_id", "amount"])).collect() == []
