"""Visits, scores, blacklists and profiles on rows made up for the tests, against plain versions."""

import datetime
import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from quarry.operators import clicks, profiling, users, visits
from quarry.operators.ranks import levels_over_all
from quarry.plans import clicks as p_clicks
from quarry.sources.tables import load

START = datetime.datetime(2025, 1, 1)
CLICK = "user_id string, ad_id string, timestamp timestamp_ntz"
ORDER = "user_id string, timestamp timestamp_ntz, cents int"


def minutes(n):
    return START + datetime.timedelta(minutes=n)


def orders_of(spark, rows):
    return spark.createDataFrame(rows, ORDER).withColumn("amount", (F.col("cents") / 100).cast("decimal(18,2)")).drop("cents")


def test_visits_across_hours_and_exact_pauses(spark):
    draw = random.Random(4)
    # One user never rests for more than half an hour, another always rests a second longer.
    clicked = [("busy", "a", minutes(30 * i)) for i in range(200)] + [("slow", "a", minutes(30 * i) + datetime.timedelta(seconds=i)) for i in range(50)]
    clicked += [(draw.choice(["u1", "u2", ""]), "a", minutes(draw.randint(0, 3000))) for _ in range(200)]
    bought = [(draw.choice(["u1", "busy", "u3"]), minutes(draw.randint(0, 3000)), draw.randint(1, 99)) for _ in range(100)]
    events = {}
    for user, at, cents in [(u, t, None) for u, _, t in clicked] + bought:
        events.setdefault(user, []).append((at, cents))
    expected = []
    for user, rows in events.items():
        last = None
        for at, cents in sorted(rows, key=lambda r: r[0]) if user else []:
            if last is None or at - last > datetime.timedelta(minutes=30):
                expected.append([user, at, at, 0, 0, 0])
            visit, last = expected[-1], at
            visit[2] = at
            visit[3] += cents is None
            visit[4] += cents is not None
            visit[5] += cents or 0
    got = visits.shopping_visits(spark.createDataFrame(clicked, CLICK), orders_of(spark, bought)).collect()
    assert sorted([*r[:5], int(r.amount * 100)] for r in got) == sorted(expected)
    assert sum(r.user_id == "slow" for r in got) == 50


def test_peak_of_clicks_within_a_day(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["busy"] * 5 + ["u1"]), draw.choice("ab"), minutes(60 * draw.randint(-80, 80))) for _ in range(300)]
    rows += [("edge", "a", START), ("edge", "a", minutes(1440)), ("edge", "b", minutes(1))]
    want = {}
    for user, ad, at in rows:
        n = sum(u == user and a == ad and at <= t < at + datetime.timedelta(hours=24) for u, a, t in rows)
        want[user] = max(want.get(user, 0), n)
    assert want["edge"] == 1
    got = clicks.peak_clicks(spark.createDataFrame(rows, CLICK)).collect()
    assert {r.user_id: r.peak_clicks for r in got} == want


def test_blacklist_renewed_twice_is_the_same(spark, sf_dir, tmp_path):
    first = p_clicks.refresh_blacklist(spark, sf_dir, str(tmp_path / "next"))
    blocked = {r.user_id for r in load(spark, sf_dir, "blacklist").where("blocked").collect()}
    assert blocked <= {r.user_id for r in first.where("blocked").collect()}
    found = clicks.user_clicks(load(spark, sf_dir, "line_topic"), ["timestamp", "user_id", "ad_id"])
    again = clicks.refresh_blacklist(found, load(spark, str(tmp_path / "next"), "blacklist"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_scores_of_buyers_with_equal_values(spark):
    draw = random.Random(8)
    rows = [(f"u{draw.randint(0, 40)}", minutes(60 * draw.randint(0, 9)), draw.choice([5, 5, 5, 70])) for _ in range(150)]
    buyers = {}
    for user, at, cents in rows:
        last, n, total = buyers.get(user, (START, 0, 0))
        buyers[user] = (max(last, at), n + 1, total + cents)
    columns = [sorted(b[i] for b in buyers.values()) for i in range(3)]
    want = {u: [1 + 5 * bisect_left(columns[i], b[i]) // len(buyers) for i in range(3)] for u, b in buyers.items()}
    got = users.buyer_segments(orders_of(spark, rows + [("", START, 1)])).collect()
    assert {r.user_id: [r.recency_score, r.frequency_score, r.amount_score] for r in got} == want


def test_levels_over_many_tasks(spark):
    values = [i % 97 for i in range(1000)] + [None, None]
    got = levels_over_all(spark.createDataFrame([(v,) for v in values], "v int").repartition(5), "v").collect()
    order = sorted(-1 if v is None else v for v in values)
    assert {r.v: (r._n, r._lower, r._all) for r in got} == {v: (values.count(v), bisect_left(order, -1 if v is None else v), 1002) for v in set(values)}


def test_profile_under_any_names(spark):
    lines = spark.createDataFrame([("b,x, ,9",), ("a,,é",), ("a",), ("b,x",), ("",), (None,)], "line string")
    got = [tuple(r) for r in profiling.column_profile(lines, ["Date", "date", "a.b`"]).orderBy("position").collect()]
    assert got == [("Date", 1, 4, 2, 2, "a", 2), ("date", 2, 2, 4, 1, "x", 2), ("a.b`", 3, 2, 4, 2, " ", 1)]
    with pytest.raises(ValueError):
        profiling.column_profile(lines, [])
    assert [tuple(r) for r in profiling.column_profile(lines.limit(0), ["a"]).collect()] == [("a", 1, 0, 0, 0, None, 0)]


def test_user_reports_without_rows(spark):
    none, searches = orders_of(spark, []), spark.createDataFrame([], "date date, user_id string, keyword string")
    clicked = spark.createDataFrame([], CLICK)
    assert users.buyer_segments(none).collect() == []
    assert users.keyword_sales(searches, none).collect() == []
    assert visits.shopping_visits(clicked, none).collect() == []
    assert clicks.refresh_blacklist(clicked, spark.createDataFrame([], "user_id string, blocked boolean")).collect() == []
