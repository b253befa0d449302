"""Run one job from the command line.

    python -m quarry JOB TABLES_DIR [--out FOLDER] [--show N]

JOB is a job name such as ``sales_by_period`` or ``order_stream_metrics``
(``python -m quarry --list`` prints them). Without ``--out`` the first rows
are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans import clicks, keyed, offsets, orders, sales, search, staff, streams, users, votes, words

JOBS = {
    "sales_by_period": sales.sales_by_period,
    "sales_by_year": sales.sales_by_year,
    "sales_by_location": sales.sales_by_location,
    "sales_lines": sales.sales_lines,
    "sales_highlights": sales.sales_highlights,
    "items_bought_together": sales.items_bought_together,
    "search_log_ingest": search.search_log_ingest,
    "filter_allowed_searches": search.filter_allowed_searches,
    "keyword_uv": search.keyword_uv,
    "keyword_uv_approx": search.keyword_uv_approx,
    "keyword_uv_rank": search.keyword_uv_rank,
    "top_keywords": search.top_keywords,
    "column_profile": search.column_profile,
    "pair_counts": votes.pair_counts,
    "subject_teacher_rank": votes.subject_teacher_rank,
    "rank_in_group": votes.rank_in_group,
    "row_number_in_group": votes.row_number_in_group,
    "parse_order_log": orders.parse_order_log,
    "order_log_rejects": orders.order_log_rejects,
    "total_volume": orders.total_volume,
    "orders_by_category": orders.orders_by_category,
    "volume_by_category": orders.volume_by_category,
    "order_metrics": orders.order_metrics,
    "write_metrics": orders.write_metrics,
    "read_ip_ranges": orders.read_ip_ranges,
    "ignored_rules": orders.ignored_rules,
    "locate_ip": orders.locate_ip,
    "orders_by_province": orders.orders_by_province,
    "publish_order_records": orders.publish_order_records,
    "drop_blacklisted": clicks.drop_blacklisted,
    "billable_clicks_by_ad": clicks.billable_clicks_by_ad,
    "ad_sales": clicks.ad_sales,
    "refresh_blacklist": clicks.refresh_blacklist,
    "user_activity": users.user_activity,
    "buyer_retention": users.buyer_retention,
    "buyer_segments": users.buyer_segments,
    "keyword_sales": users.keyword_sales,
    "shopping_visits": users.shopping_visits,
    "latest_by_key": keyed.latest_by_key,
    "lookup_keys": keyed.lookup_keys,
    "lookup_hash_fields": keyed.lookup_hash_fields,
    "list_range": keyed.list_range,
    "set_members": keyed.set_members,
    "set_union": keyed.set_union,
    "set_difference": keyed.set_difference,
    "set_intersection": keyed.set_intersection,
    "sample_members": keyed.sample_members,
    "leaderboard_slice": keyed.leaderboard_slice,
    "score_range_count": keyed.score_range_count,
    "ordered_lists": keyed.ordered_lists,
    "offset_ranges": offsets.offset_ranges,
    "resume_offsets": offsets.resume_offsets,
    "resume_from_latest_row": offsets.resume_from_latest_row,
    "latest_commit": offsets.latest_commit,
    "read_topic_from": offsets.read_topic_from,
    "rebuild_committed_counts": offsets.rebuild_committed_counts,
    "tokenize": words.tokenize,
    "word_count": words.word_count,
    "top_words": words.top_words,
    "staff_ingest": staff.staff_ingest,
    "staff_rejects": staff.staff_rejects,
    "teen_members": staff.teen_members,
    "name_labels": staff.name_labels,
    "rows_to_map": staff.rows_to_map,
    "vertex_table": staff.vertex_table,
    "sql_over_views": staff.sql_over_views,
    "stream_batch_counts": streams.stream_batch_counts,
    "stream_running_totals": streams.stream_running_totals,
    "stream_running_counts": streams.stream_running_counts,
    "stream_sliding_counts": streams.stream_sliding_counts,
    "stream_hot_terms": streams.stream_hot_terms,
    "stream_drop_blacklisted": streams.stream_drop_blacklisted,
    "order_stream_metrics": streams.order_stream_metrics,
    "word_counts_to_table": streams.word_counts_to_table,
    "stream_hot_terms_final": streams.stream_hot_terms_final,
    "billable_clicks_stream": streams.billable_clicks_stream,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
