"""Jobs whose result SQL cannot state exactly, checked by brute force or round trips."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import keyed, orders, staff


def test_sample_draws_min_n_members_of_every_set(spark, sf_dir):
    sample = keyed.sample_members(spark, sf_dir)
    members = keyed.set_members(spark, sf_dir)
    assert sorted(tuple(r) for r in sample.select("key", "member").collect()) == sorted(tuple(r) for r in members.collect())
    per_key = sample.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.sum(F.col("drawn").cast("int")).alias("drawn"))
    assert per_key.where(F.col("drawn") != F.least(F.col("size"), F.lit(3))).count() == 0
    again = keyed.sample_members(spark, sf_dir)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in sample.collect())


def test_vertices_are_the_distinct_records_with_unique_ids(spark, sf_dir):
    vertices = staff.vertex_table(spark, sf_dir)
    people = staff.staff_ingest(spark, sf_dir).distinct()
    assert vertices.count() == people.count() == vertices.select("id").distinct().count()
    round_trip = vertices.select("attr.name", "attr.age", "props.depId", "props.gender", "props.salary")
    assert round_trip.exceptAll(people.select("name", "age", "depId", "gender", "salary")).count() == 0


def test_sql_over_views_equals_the_dataframe_computation(spark, sf_dir):
    got = {r.depId: (r.teens, r.avg_salary) for r in staff.sql_over_views(spark, sf_dir).collect()}
    people = staff.staff_ingest(spark, sf_dir).where(F.col("age").between(13, 19))
    want = {
        r.depId: (r.teens, r.avg_salary)
        for r in people.groupBy("depId").agg(F.count(F.lit(1)).alias("teens"), F.avg("salary").alias("avg_salary")).collect()
    }
    assert got == want


def test_store_writes_round_trip_to_the_metrics(spark, sf_dir):
    commands = {(r.command, r.key, r.field): r.value for r in orders.write_metrics(spark, sf_dir).collect()}
    metrics = orders.order_metrics(spark, sf_dir).collect()
    for m in metrics:
        if m.metric == "total":
            assert commands[("set", "orders:total_orders", None)] == str(m.orders)
            assert commands[("set", "orders:total_volume", None)] == str(m.amount)
        elif m.metric == "category":
            assert commands[("hset", "orders:category_orders", m.name)] == str(m.orders)
            assert commands[("zadd", "orders:category_volume", m.name)] == str(m.amount)
        else:
            assert commands[("hset", "orders:province_orders", m.name)] == str(m.orders)
            assert commands[("hset", "orders:province_volume", m.name)] == str(m.amount)
    assert len(commands) == 2 * len(metrics)


def test_written_tables_read_back_as_the_query_results(spark, sf_dir, tmp_path):
    from quarry.plans import sales, search
    from quarry.sources.tables import load

    paths = sales.write_sales_report(spark, sf_dir, str(tmp_path / "sales"))
    written = sorted(tuple(r) for r in spark.read.parquet(paths["report"]).collect())
    assert written == sorted(tuple(r) for r in sales.sales_by_period(spark, sf_dir).collect())
    headers = load(spark, sf_dir, "order_headers").dropDuplicates(["ordernumber"])
    assert spark.read.parquet(paths["rejected_headers"]).count() == headers.where(
        "dateid IS NULL OR NOT dateid RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' OR try_to_date(dateid, 'yyyy-M-d') IS NULL"
    ).count()

    paths = search.write_search_log(spark, sf_dir, str(tmp_path / "search"))
    accepted = spark.read.parquet(paths["accepted"])
    rejected = spark.read.parquet(paths["rejected"])
    assert accepted.count() + rejected.count() == load(spark, sf_dir, "search_log").count()
    ingest = search.search_log_ingest(spark, sf_dir).where("status = 'ok'").drop("status", "reason", "line")
    cols = ["date", "user_id", "keyword", "city", "platform", "version"]
    assert accepted.select(*cols).exceptAll(ingest.select(*cols)).count() == 0
    assert ingest.select(*cols).exceptAll(accepted.select(*cols)).count() == 0

    paths = staff.write_staff(spark, sf_dir, str(tmp_path / "staff"))
    back = spark.read.parquet(paths["accepted"])
    assert back.exceptAll(staff.staff_ingest(spark, sf_dir)).count() == 0
    assert back.count() + spark.read.parquet(paths["rejected"]).count() == load(spark, sf_dir, "staff_json").count()


def test_results_never_replace_what_a_folder_holds(spark, sf_dir, tmp_path):
    from pyspark.errors import AnalysisException

    from quarry.__main__ import main
    from quarry.plans import search

    kept = tmp_path / "accepted" / "notes.txt"
    kept.parent.mkdir()
    kept.write_text("mine", encoding="utf-8")
    for write in (
        lambda: staff.write_staff(spark, sf_dir, str(tmp_path)),
        lambda: search.write_search_log(spark, sf_dir, str(tmp_path)),
        lambda: main(["top_words", sf_dir, "--out", str(tmp_path)]),
    ):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write()
    assert kept.read_text(encoding="utf-8") == "mine"
