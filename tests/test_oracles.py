"""Every batch job against its SQL statement of the same result, run by DuckDB."""

import pytest

from quarry.operators import attribution, baskets, clicks, enrich, keyed, offsets, orders, profiling, ranking, recount, sales, search, staff, users, visits, words
from quarry.plans import clicks as p_clicks
from quarry.plans import keyed as p_keyed
from quarry.plans import offsets as p_offsets
from quarry.plans import orders as p_orders
from quarry.plans import sales as p_sales
from quarry.plans import search as p_search
from quarry.plans import staff as p_staff
from quarry.plans import users as p_users
from quarry.plans import votes as p_votes
from quarry.plans import words as p_words
from tests.compare import assert_same_rows

CASES = [
    (p_sales.sales_by_period, sales.SALES_BY_PERIOD_SQL),
    (p_sales.sales_by_year, sales.SALES_BY_YEAR_SQL),
    (p_sales.sales_by_location, sales.SALES_BY_LOCATION_SQL),
    (p_sales.sales_lines, sales.SALES_LINES_SQL),
    (p_search.search_log_ingest, search.SEARCH_LOG_INGEST_SQL),
    (p_search.filter_allowed_searches, search.FILTER_ALLOWED_SEARCHES_SQL),
    (p_search.keyword_uv, search.KEYWORD_UV_SQL),
    (p_search.keyword_uv_rank, search.KEYWORD_UV_RANK_SQL),
    (p_search.top_keywords, search.TOP_KEYWORDS_SQL),
    (p_votes.pair_counts, ranking.PAIR_COUNTS_SQL),
    (p_votes.subject_teacher_rank, ranking.SUBJECT_TEACHER_RANK_SQL),
    (p_votes.rank_in_group, ranking.RANK_IN_GROUP_SQL),
    (p_votes.row_number_in_group, ranking.ROW_NUMBER_IN_GROUP_SQL),
    (p_orders.parse_order_log, orders.PARSE_ORDER_LOG_SQL),
    (p_orders.order_log_rejects, orders.ORDER_LOG_REJECTS_SQL),
    (p_orders.total_volume, orders.TOTAL_VOLUME_SQL),
    (p_orders.orders_by_category, orders.ORDERS_BY_CATEGORY_SQL),
    (p_orders.volume_by_category, orders.VOLUME_BY_CATEGORY_SQL),
    (p_orders.read_ip_ranges, enrich.READ_IP_RANGES_SQL),
    (p_orders.ignored_rules, enrich.IGNORED_RULES_SQL),
    (p_orders.locate_ip, orders.LOCATE_IP_SQL),
    (p_orders.orders_by_province, orders.ORDERS_BY_PROVINCE_SQL),
    (p_orders.publish_order_records, orders.PUBLISH_ORDER_RECORDS_SQL),
    (p_orders.order_metrics, orders.ORDER_METRICS_SQL),
    (p_clicks.drop_blacklisted, clicks.DROP_BLACKLISTED_SQL),
    (p_clicks.billable_clicks_by_ad, clicks.BILLABLE_CLICKS_BY_AD_SQL),
    (p_keyed.latest_by_key, keyed.LATEST_BY_KEY_SQL),
    (p_keyed.lookup_keys, keyed.LOOKUP_KEYS_SQL),
    (p_keyed.set_members, keyed.SET_MEMBERS_SQL),
    (p_keyed.set_union, keyed.SET_UNION_SQL),
    (p_keyed.set_difference, keyed.SET_DIFFERENCE_SQL),
    (p_keyed.set_intersection, keyed.SET_INTERSECTION_SQL),
    (p_keyed.leaderboard_slice, keyed.LEADERBOARD_SLICE_SQL),
    (p_keyed.score_range_count, keyed.SCORE_RANGE_COUNT_SQL),
    (p_keyed.ordered_lists, keyed.ORDERED_LISTS_SQL),
    (p_offsets.offset_ranges, offsets.OFFSET_RANGES_SQL),
    (p_offsets.resume_offsets, offsets.RESUME_OFFSETS_SQL),
    (p_offsets.resume_from_latest_row, offsets.RESUME_FROM_LATEST_ROW_SQL),
    (p_offsets.latest_commit, offsets.LATEST_COMMIT_SQL),
    (p_offsets.read_topic_from, offsets.READ_TOPIC_FROM_SQL),
    (p_words.tokenize, words.TOKENIZE_SQL),
    (p_words.word_count, words.WORD_COUNT_SQL),
    (p_words.top_words, words.TOP_WORDS_SQL),
    (p_staff.staff_ingest, staff.STAFF_INGEST_SQL),
    (p_staff.staff_rejects, staff.STAFF_REJECTS_SQL),
    (p_staff.teen_members, staff.TEEN_MEMBERS_SQL),
    (p_staff.name_labels, staff.NAME_LABELS_SQL),
    (p_staff.rows_to_map, staff.ROWS_TO_MAP_SQL),
    (p_clicks.ad_sales, attribution.AD_SALES_SQL),
    (p_offsets.rebuild_committed_counts, recount.REBUILD_COMMITTED_COUNTS_SQL),
    (p_sales.items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    (p_users.buyer_retention, users.BUYER_RETENTION_SQL),
    (p_sales.sales_highlights, sales.SALES_HIGHLIGHTS_SQL),
    (p_users.user_activity, users.USER_ACTIVITY_SQL),
    (p_users.buyer_segments, users.BUYER_SEGMENTS_SQL),
    (p_users.keyword_sales, users.KEYWORD_SALES_SQL),
    (p_users.shopping_visits, visits.SHOPPING_VISITS_SQL),
    (p_clicks.refresh_blacklist, clicks.REFRESH_BLACKLIST_SQL),
    (p_search.column_profile, profiling.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    result = job(spark, sf_dir)
    assert_same_rows([tuple(r) for r in result.collect()], duck.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    """The same over a small copy of the tables with nulls, repeated rows and repeated keys."""
    result = job(spark, odd_dir)
    assert_same_rows([tuple(r) for r in result.collect()], duck_odd.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_uv_stays_within_its_error_bound(spark, duck, folder):
    import os

    from tests.conftest import data_root

    approx = {(r.date, r.keyword): r.uv for r in p_search.keyword_uv_approx(spark, os.path.join(data_root(), folder)).collect()}
    exact = {(r.date, r.keyword): r.uv for r in p_search.keyword_uv(spark, os.path.join(data_root(), folder)).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - e) <= max(1, 0.15 * e), (k, approx[k], e)
