"""Small handmade inputs, including odd rows: sentinels, bad list items, NULLs, repeats."""

import math

from pyspark.sql import functions as F

from eventworks.plans import clickstream, orders, tracking, udx
from eventworks.plans.clickstream import ACTION_COLUMNS


def _actions(spark, rows):
    full = []
    for r in rows:
        base = {"action_date": "2024-03-01", "user_id": 1, "session_id": "s1", "page_id": 1, "action_time": "2024-03-01 00:00:00",
                "search_keyword": "null", "click_category_id": -1, "click_product_id": -1, "order_category_ids": "null",
                "order_product_ids": "null", "pay_category_ids": "null", "pay_product_ids": "null", "city_id": 1}
        base.update(r)
        full.append(tuple(base[c] for c in ACTION_COLUMNS))
    ddl = ("action_date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, "
           "click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string, "
           "pay_category_ids string, pay_product_ids string, city_id bigint")
    return spark.createDataFrame(full, ddl)


def test_category_counts_with_odd_list_items(spark):
    df = _actions(spark, [
        {"click_category_id": 5},
        {"click_category_id": 5},  # a repeated row counts again
        {"order_category_ids": " 5, 7,7,x,,-1,1.5"},
        {"pay_category_ids": "7"},
        {"click_category_id": 9, "order_category_ids": "5"},  # a click wins over its order list
        {"search_keyword": " NULL "},
    ])
    got = {r["category_id"]: (r["clicks"], r["orders"], r["payments"]) for r in clickstream.category_action_counts(df).collect()}
    assert got == {5: (2, 1, 0), 7: (0, 2, 1), 9: (1, 0, 0)}
    top = [r["category_id"] for r in clickstream.hot_categories(df, k=2).orderBy("rank").collect()]
    assert top == [5, 9]


def test_ingest_quarantines_bad_times(spark, tmp_path):
    df = _actions(spark, [
        {"action_time": "2024-03-01 10:00:00 "},
        {"action_time": "2024-03-02 10:00:00"},
        {"action_time": "garbage"},
        {"order_category_ids": "1, 2,x", "search_keyword": " Null"},
    ])
    clean, counts = clickstream.action_log_ingest(df, str(tmp_path / "ingest"))
    assert counts == {"valid": 2, "quarantined": 2}
    lists = [r["order_category_ids"] for r in clean.collect()]
    assert sorted(map(str, lists)) == sorted(map(str, [None, [1, 2]]))


def test_sample_is_repeatable_and_within_bounds(spark, sf_medium):
    df = spark.read.parquet(f"{sf_medium}/user_actions.parquet")
    n = df.count()
    a = clickstream.sample_rows(df, 0.01, seed=11)
    b = clickstream.sample_rows(df, 0.01, seed=11)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(df).count() == 0


def test_approximate_users_within_five_percent(spark, sf_medium):
    df = spark.read.parquet(f"{sf_medium}/user_actions.parquet")
    exact = {(r[0], r[1]): r[2] for r in clickstream.daily_unique_users(df).collect()}
    approx = {(r[0], r[1]): r[2] for r in clickstream.approx_daily_users(df).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= math.ceil(0.05 * n)
        if n == 1:
            assert approx[key] == 1


def test_fold_applies_start_value_per_bucket_and_at_merge(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 3.0), (1, 4.0)], "b bigint, q double")
    row = orders.fold_all(df, "q", F.col("b"), zero=10.0, buckets=2).first()
    assert row["total_fold"] == 40.0 and row["total_reduce"] == 10.0


def test_top_n_ties_do_not_extend(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 1, 9.5), (1, 2, 1, 1, 30.0), (1, 3, 1, 1, 12.0), (2, 1, 1, 1, 5.0)],
        "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, l_extendedprice double",
    )
    got = sorted((r[0], r[1], r[3]) for r in orders.top_n_per_group(df, 2).collect())
    assert got == [(1, 1, 30.0), (1, 2, 12.0), (2, 1, 5.0)]


def test_mean_balance_per_group_and_overall(spark):
    df = spark.createDataFrame([(1, 9000.0), (1, 11000.0), (2, 7000.0), (2, 7100.0), (2, 7000.0), (3, 7000.0), (3, None)],
                               "c_nationkey int, c_acctbal double")
    got = {(r[0], r[1]): round(r[2], 2) for r in orders.mean_balance(df).collect()}
    assert got == {("nation", 1): 10000.0, ("nation", 2): 7033.33, ("nation", 3): 7000.0, ("all", None): 8016.67}


def test_function_surface_examples(spark):
    df = spark.createDataFrame([(1, "one", "one"), (2, "three", "three"), (3, "four", "four")], "doc_id bigint, lang string, source string")
    assert udx.scalar_udf(df).where("doc_id = 1").first()["value"] == "ss2s:one,one"
    assert udx.udaf_total_length(df).first()["total"] == 24
    three = spark.range(3)
    four = spark.range(4)
    assert udx.udf_with_resources(df, [three, four, four]).first()["total"] == 35
    lengths = udx.udtf_lengths(df.withColumnRenamed("lang", "text")).orderBy("doc_id").collect()
    assert [(r["a"], r["len"]) for r in lengths] == [("one", 3), ("three", 5), ("four", 4)]


def test_nearest_pay_prefers_earlier_on_equal_distance(spark):
    rows = [
        (1, 10, "pv", 100), (1, 20, "buy", 90), (1, 21, "buy", 110),  # equally near: the earlier wins
        (1, 11, "pv", 200), (2, 12, "pv", 50),  # a user with no purchase passes through
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, behavior string, ts bigint")
    got = sorted(tuple(r) for r in tracking.nearest_pay_join(df).collect())
    assert got == [(1, 100, 10, 90, 20, "10, pay 20"), (1, 200, 11, 110, 21, "11, pay 21"), (2, 50, 12, None, None, "12")]


def test_holdout_cap_grants_in_user_then_rank_order(spark):
    rows = []
    for user in (3, 1, 2):
        for i in range(4):
            rows.append({"user_id": user, "session_id": f"s{user}", "action_time": f"2024-03-01 00:00:0{i}"})
    df = _actions(spark, rows)
    got = clickstream.holdout_per_user(df, start=1, stop=3, cap=5)
    tests = sorted((r["user_id"], r["rnk"]) for r in got.where("split = 'test'").collect())
    assert tests == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    assert got.count() == 12


def test_keyed_sample_keeps_whole_sessions(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/user_actions.parquet")
    a = clickstream.sample_rows(df, 0.2, seed=3, key="session_id")
    b = clickstream.sample_rows(df.repartition(7), 0.2, seed=3, key="session_id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {r[0] for r in a.select("session_id").distinct().collect()}
    assert a.count() == df.where(F.col("session_id").isin(list(kept))).count()


def test_log_counts_are_observed_in_the_same_pass(spark, sf_small, tmp_path):
    from eventworks.plans import weblogs

    lines = spark.read.parquet(f"{sf_small}/log_lines.parquet")
    web = lines.where(F.col("file_path").startswith("/landing/web/")).count()
    def counts(job):
        return {r["name"]: r["rows"] for r in spark.read.parquet(str(tmp_path / job / "counts")).collect()}

    kept = weblogs.filter_short_logs(lines, str(tmp_path / "short")).count()
    assert counts("short") == {"kept": kept, "dropped": web - kept} and 0 < kept < web
    parsed = weblogs.clean_access_log(lines, str(tmp_path / "clean"))
    valid = spark.read.parquet(str(tmp_path / "clean" / "lines" / "valid=true")).count()
    assert counts("clean") == {"valid": valid, "invalid": web - valid} and parsed.count() == web


def test_copy_reports_dirty_records(spark, tmp_path):
    from eventworks.plans.storage import copy_table_cast

    rows = spark.createDataFrame([(" 7", "1.5"), ("x", "2"), (None, None), ("8", "y")], "id string, amount string")
    copied = copy_table_cast(rows, [(1, "id", "bigint"), (2, "amount", "double")], str(tmp_path))
    assert sorted(map(tuple, copied.collect()), key=str) == [(7, 1.5), (None, None)]
    assert {r["name"]: r["rows"] for r in spark.read.parquet(str(tmp_path / "counts")).collect()} == {"copied": 2, "dirty": 2}
