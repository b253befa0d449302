"""Property tests: optimised operators against brute-force versions on generated inputs."""

import io
import contextlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.enrich import locate_ip
from quarry.operators.positions import positions_within_groups

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def rules_and_addresses(draw):
    cuts = sorted(draw(st.sets(st.integers(0, 2**32 - 1), min_size=2, max_size=12)))
    rules = []
    for i in range(0, len(cuts) - 1, 2):
        rules.append((cuts[i], cuts[i + 1], f"p{i}"))
    near = [c + d for c in cuts for d in (-1, 0, 1) if 0 <= c + d < 2**32]
    numbers = draw(st.lists(st.one_of(st.sampled_from(near), st.integers(0, 2**32 - 1)), min_size=1, max_size=20))
    return rules, numbers


def _dotted(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


@SETTINGS
@given(data=rules_and_addresses(), shift=st.sampled_from([12, 16, 24]))
def test_bucketed_range_lookup_equals_brute_force(spark, data, shift):
    rules, numbers = data
    rules_df = spark.createDataFrame(rules, "start_ip bigint, end_ip bigint, province string")
    rows = spark.createDataFrame([(i, _dotted(n)) for i, n in enumerate(numbers)], "id int, ip string")
    got = {r.id: r.province for r in locate_ip(rows, rules_df, shift=shift).collect()}
    want = {}
    for i, n in enumerate(numbers):
        hit = [p for s, e, p in rules if s <= n <= e]
        want[i] = hit[0] if hit else "unknown"
    assert got == want


@SETTINGS
@given(
    keys=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-(2**40), 2**40)), min_size=1, max_size=60, unique_by=lambda t: t),
    width=st.sampled_from([1, 3, 1000, 1 << 20]),
)
def test_bucketed_positions_equal_row_numbers(spark, keys, width):
    df = spark.createDataFrame(keys, "g string, k bigint")
    got = positions_within_groups(df, ["g"], "k", "pos", "n", width=width)
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).cast("int"))
    assert sorted((r.g, r.k, r.pos) for r in got.collect()) == sorted((r.g, r.k, r.pos) for r in want.collect())


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_range_lookup_plans_a_hash_join(spark):
    rules = spark.createDataFrame([(0, 100, "p")], "start_ip bigint, end_ip bigint, province string")
    rows = spark.createDataFrame([("0.0.0.1",)], "ip string")
    plan = _plan(locate_ip(rows, rules))
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_batch_jobs_stay_in_the_jvm(spark, sf_dir):
    from quarry.plans import clicks, keyed, offsets, orders, sales, search, staff, votes, words

    jobs = [
        sales.sales_by_period, search.keyword_uv_rank, search.top_keywords, votes.subject_teacher_rank,
        orders.orders_by_province, orders.write_metrics, clicks.billable_clicks_by_ad, keyed.ordered_lists,
        keyed.sample_members, offsets.read_topic_from, words.top_words, staff.rows_to_map,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__


def test_top_n_limits_each_group_before_the_shuffle(spark, sf_dir):
    from quarry.plans import keyed, search

    for job in (keyed.leaderboard_slice, search.top_keywords):
        assert "WindowGroupLimit" in _plan(job(spark, sf_dir)), job.__name__


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2"]), st.text(min_size=0, max_size=10), st.integers(0, 4)),
        min_size=1,
        max_size=50,
        unique_by=lambda t: (t[0], t[1]),
    ),
    descending=st.booleans(),
)
def test_level_rankings_equal_window_rankings(spark, rows, descending):
    from quarry.operators.ranks import dense_rank_within, rank_within, row_number_within

    df = spark.createDataFrame(rows, "g string, name string, v bigint")
    order = F.col("v").desc() if descending else F.col("v").asc()
    w = Window.partitionBy("g").orderBy(order)
    want = df.select(
        "g", "name",
        F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
        F.row_number().over(Window.partitionBy("g").orderBy(order, F.col("name"))).alias("n"),
    )
    want = {(r.g, r.name): (r.r, r.d, r.n) for r in want.collect()}
    r = {(x.g, x.name): x.rank for x in rank_within(df, ["g"], "v", descending).collect()}
    d = {(x.g, x.name): x.rank for x in dense_rank_within(df, ["g"], "v", descending).collect()}
    n = {(x.g, x.name): x.rank for x in row_number_within(df, ["g"], "v", "name", descending, width=1 << 40).collect()}
    assert {k: (r[k], d[k], n[k]) for k in want} == want
