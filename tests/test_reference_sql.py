"""Library queries against their DuckDB reference SQL, on the small scale and on the odd
tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from eventworks.plans import (
    cells,
    changes,
    clickstream,
    contacts,
    credit,
    orders,
    payments,
    risk,
    sensors,
    storage,
    text,
    tracking,
    udx,
    weblogs,
)
from eventworks.streaming import delivery
from tests.oracle import assert_same, duckdb_result

CASES = [
    (clickstream.hot_categories_query, clickstream.HOT_CATEGORIES_SQL),
    (clickstream.category_action_counts_query, clickstream.CATEGORY_ACTION_COUNTS_SQL),
    (clickstream.hot_category_sessions_query, clickstream.HOT_CATEGORY_SESSIONS_SQL),
    (clickstream.page_conversion_query, clickstream.PAGE_CONVERSION_SQL),
    (clickstream.page_transitions_query, clickstream.PAGE_TRANSITIONS_SQL),
    (clickstream.session_summary_query, clickstream.SESSION_SUMMARY_SQL),
    (clickstream.daily_unique_users_query, clickstream.DAILY_UNIQUE_USERS_SQL),
    (clickstream.session_length_histogram_query, clickstream.SESSION_LENGTH_HISTOGRAM_SQL),
    (clickstream.holdout_per_user_query, clickstream.HOLDOUT_PER_USER_SQL),
    (clickstream.action_log_ingest_query, clickstream.ACTION_LOG_INGEST_SQL),
    (clickstream.windowed_keyword_count_query, clickstream.WINDOWED_KEYWORD_COUNT_SQL),
    (weblogs.landing_file_scan_query, weblogs.LANDING_FILE_SCAN_SQL),
    (weblogs.filter_short_logs_query, weblogs.FILTER_SHORT_LOGS_SQL),
    (weblogs.clean_access_log_query, weblogs.CLEAN_ACCESS_LOG_SQL),
    (weblogs.stamp_message_query, weblogs.STAMP_MESSAGE_SQL),
    (weblogs.log_urls_query, weblogs.LOG_URLS_SQL),
    (weblogs.hits_by_hour_query, weblogs.HITS_BY_HOUR_SQL),
    (weblogs.lines_per_key_query, weblogs.LINES_PER_KEY_SQL),
    (weblogs.max_temperature_query, weblogs.MAX_TEMPERATURE_SQL),
    (weblogs.traffic_totals_query, weblogs.TRAFFIC_TOTALS_SQL),
    (weblogs.phone_prefix_buckets_query, weblogs.PHONE_PREFIX_BUCKETS_SQL),
    (weblogs.chunk_lines_query, weblogs.CHUNK_LINES_SQL),
    (weblogs.route_events_query, weblogs.ROUTE_EVENTS_SQL),
    (weblogs.adjacency_to_edges_query, weblogs.ADJACENCY_TO_EDGES_SQL),
    (text.word_count_query, text.WORD_COUNT_SQL),
    (text.inverted_index_query, text.INVERTED_INDEX_SQL),
    (sensors.split_stream_query, sensors.SPLIT_STREAM_SQL),
    (sensors.side_output_alarm_query, sensors.SIDE_OUTPUT_ALARM_SQL),
    (sensors.match_events_query, sensors.MATCH_EVENTS_SQL),
    (sensors.jump_alarm_query, sensors.JUMP_ALARM_SQL),
    (sensors.rising_alarm_query, sensors.RISING_ALARM_SQL),
    (sensors.first_event_timer_query, sensors.FIRST_EVENT_TIMER_SQL),
    (sensors.running_stats_query, sensors.RUNNING_STATS_SQL),
    (sensors.running_best_row_query, sensors.RUNNING_BEST_ROW_SQL),
    (sensors.count_window_query, sensors.COUNT_WINDOW_SQL),
    (sensors.sliding_count_window_query, sensors.SLIDING_COUNT_WINDOW_SQL),
    (sensors.watermark_audit_query, sensors.WATERMARK_AUDIT_SQL),
    (sensors.window_with_lateness_query, sensors.WINDOW_WITH_LATENESS_SQL),
    (sensors.late_rows_query, sensors.LATE_ROWS_SQL),
    (sensors.sensor_tumbling_window_query, sensors.SENSOR_TUMBLING_WINDOW_SQL),
    (sensors.sensor_sliding_window_query, sensors.SENSOR_SLIDING_WINDOW_SQL),
    (sensors.sensor_sessions_query, sensors.SENSOR_SESSIONS_SQL),
    (sensors.daily_peak_sum_query, sensors.DAILY_PEAK_SUM_SQL),
    (sensors.window_readings_query, sensors.WINDOW_READINGS_SQL),
    (delivery.latest_value_sink_query, delivery.LATEST_VALUE_SINK_SQL),
    (tracking.page_views_query, tracking.PAGE_VIEWS_SQL),
    (tracking.unique_visitors_query, tracking.UNIQUE_VISITORS_SQL),
    (tracking.hot_items_query, tracking.HOT_ITEMS_SQL),
    (tracking.marketing_stats_query, tracking.MARKETING_STATS_SQL),
    (tracking.ad_clicks_query, tracking.AD_CLICKS_SQL),
    (tracking.event_cube_query, tracking.EVENT_CUBE_SQL),
    (tracking.user_purchase_lists_query, tracking.USER_PURCHASE_LISTS_SQL),
    (tracking.nearest_pay_join_query, tracking.NEAREST_PAY_JOIN_SQL),
    (payments.reconcile_payments_query, payments.RECONCILE_PAYMENTS_SQL),
    (orders.top_n_per_group_query, orders.TOP_N_PER_GROUP_SQL),
    (orders.product_name_join_query, orders.PRODUCT_NAME_JOIN_SQL),
    (orders.lookup_join_query, orders.LOOKUP_JOIN_SQL),
    (orders.purchase_summary_query, orders.PURCHASE_SUMMARY_SQL),
    (orders.summary_stats_query, orders.SUMMARY_STATS_SQL),
    (orders.avg_by_key_query, orders.AVG_BY_KEY_SQL),
    (orders.fold_all_query, orders.FOLD_ALL_SQL),
    (orders.dedupe_rows_query, orders.DEDUPE_ROWS_SQL),
    (orders.sort_within_buckets_query, orders.SORT_WITHIN_BUCKETS_SQL),
    (orders.udaf_average_query, orders.UDAF_AVERAGE_SQL),
    (orders.line_bucket_profile_query, orders.LINE_BUCKET_PROFILE_SQL),
    (orders.latest_order_lines_query, orders.LATEST_ORDER_LINES_SQL),
    (orders.order_cogroup_query, orders.ORDER_COGROUP_SQL),
    (contacts.merge_contacts_query, contacts.MERGE_CONTACTS_SQL),
    (credit.loan_status_features_query, credit.LOAN_STATUS_FEATURES_SQL),
    (credit.overdue_window_features_query, credit.OVERDUE_WINDOW_FEATURES_SQL),
    (credit.last_loan_by_contact_query, credit.LAST_LOAN_BY_CONTACT_SQL),
    (credit.last_loan_by_customer_query, credit.LAST_LOAN_BY_CUSTOMER_SQL),
    (credit.loan_folds_query, credit.LOAN_FOLDS_SQL),
    (changes.apply_changes_query, changes.APPLY_CHANGES_SQL),
    (changes.snapshot_diff_query, changes.SNAPSHOT_DIFF_SQL),
    (changes.profile_history_query, changes.PROFILE_HISTORY_SQL),
    (changes.compact_changes_query, changes.COMPACT_CHANGES_SQL),
    (changes.read_changes_query, changes.READ_CHANGES_SQL),
    (cells.changes_to_cells_query, cells.CHANGES_TO_CELLS_SQL),
    (cells.scan_cells_query, cells.SCAN_CELLS_SQL),
    (cells.cell_versions_query, cells.CELL_VERSIONS_SQL),
    (cells.delete_cells_query, cells.DELETE_CELLS_SQL),
    (cells.copy_cells_query, cells.COPY_CELLS_SQL),
    (storage.write_delimited_query, storage.WRITE_DELIMITED_SQL),
    (storage.columnar_io_query, storage.COLUMNAR_IO_SQL),
    (storage.sequence_file_io_query, storage.SEQUENCE_FILE_IO_SQL),
    (storage.write_routed_query, storage.WRITE_ROUTED_SQL),
    (storage.manage_table_query, storage.MANAGE_TABLE_SQL),
    (storage.insert_partitions_query, storage.INSERT_PARTITIONS_SQL),
    (storage.copy_table_cast_query, storage.COPY_TABLE_CAST_SQL),
    (delivery.write_topic_query, delivery.WRITE_TOPIC_SQL),
    (delivery.document_sink_query, delivery.DOCUMENT_SINK_SQL),
    (udx.scalar_udf_query, udx.SCALAR_UDF_SQL),
    (udx.udaf_total_length_query, udx.UDAF_TOTAL_LENGTH_SQL),
    (udx.udf_with_resources_query, udx.UDF_WITH_RESOURCES_SQL),
    (udx.udtf_lengths_query, udx.UDTF_LENGTHS_SQL),
    (udx.pipe_rows_query, udx.PIPE_ROWS_SQL),
    (orders.user_profile_query, orders.USER_PROFILE_SQL),
    (orders.rating_profile_query, orders.RATING_PROFILE_SQL),
    (tracking.cogroup_apply_query, tracking.COGROUP_APPLY_SQL),
    (text.document_keywords_query, text.DOCUMENT_KEYWORDS_SQL),
    (tracking.user_retention_query, tracking.USER_RETENTION_SQL),
    (orders.nation_sales_query, orders.NATION_SALES_SQL),
    (risk.loan_risk_report_query, risk.LOAN_RISK_REPORT_SQL),
    (tracking.purchase_funnel_query, tracking.PURCHASE_FUNNEL_SQL),
    (clickstream.category_affinity_query, clickstream.CATEGORY_AFFINITY_SQL),
    (weblogs.site_daily_report_query, weblogs.SITE_DAILY_REPORT_SQL),
]

DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, runner, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(runner(spark, data_dir), duckdb_result(data_dir, sql))


@pytest.mark.parametrize("folder", DIRS)
def test_partition_summaries_cover_every_line(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = udx.map_partitions_query(spark, data_dir)
    assert got.select("partition").distinct().count() == got.count()
    found = got.selectExpr("sum(rows)", "sum(bytes)", "sum(web_lines)", "max(max_line_bytes)").first()
    size = "octet_length(encode(coalesce(line, '')))"
    sums = f"count(*), sum({size}), count(*) FILTER (starts_with(file_path, '/landing/web/')), max({size})"
    assert tuple(found) == tuple(duckdb_result(data_dir, f"SELECT {sums} FROM log_lines").iloc[0])
