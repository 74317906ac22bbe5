"""General relational operators, column helpers and sources on small inputs."""

from pyspark.sql import functions as F

from eventworks.functions.text import extract_year, fixed_width, merge_counts, split_key_value, stamp_message, strip_marker
from eventworks.operators import relational as R
from eventworks.plans.storage import sequence_file_io
from eventworks.sources.memory import from_rows, read_lines, scan_table, stream_to_table


def test_operators(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 3.0), (1, "b", 5.0), (2, "c", None), (3, "d", 1.0)], "k bigint, s string, v double")
    assert sorted(r["fold"] for r in R.kfold_split(df, "k", k=2).collect()) == [0, 0, 1, 1]
    assert R.hash_sample(df, "s", 1.0).count() == 4 and R.hash_sample(df, "s", 0.0).count() == 0
    prof = {r["bucket"]: (r["rows"], r["max"], r["max_sum"]) for r in R.partition_profile(df, "v", F.col("k") % 2).collect()}
    assert prof == {1: (3, 5.0, 5.0), 0: (1, None, 5.0)}
    detail = spark.createDataFrame([(5.0, "x"), (5.0, "y")], "dv double, d string")
    assert R.latest_row_join(df.where("k = 1"), "k", "v", detail, "dv").count() == 2
    assert [r["values"] for r in R.group_collect(df, "k", "s").orderBy("key").collect()][0] == ["a", "b"]
    two = {r["k"]: r["total"] for r in R.two_level_agg(df, "k", F.col("s"), "v", zero=4.0).collect()}
    assert two == {1: 9.0, 2: 4.0, 3: 4.0}
    cond = R.conditional_agg(df, ["k"], counts={"big": F.col("v") > 2}, flags={"any_null": F.col("v").isNull()},
                             sums={"big_sum": (F.col("v") > 2, F.col("v"))}).where("k = 1").first()
    assert (cond["big"], cond["any_null"], cond["big_sum"]) == (2, False, 8.0)
    counted, seen = R.with_counters(df, "c", nulls=F.col("v").isNull())
    counted.collect()
    assert seen.get["nulls"] == 1
    both = R.connect_map(df.where("v > 2"), df.where("v <= 2"), [F.col("k"), F.lit("alarm").alias("kind")], [F.col("k")])
    assert both.where("kind = 'alarm'").count() == 2 and both.count() == 3
    cells = R.rows_to_cells(df, "k", "info")
    assert cells.count() == 7
    typed = R.apply_schema(spark.createDataFrame([("1,x",), ("y,z",)], "value string"), "a int, b string")
    assert [tuple(r) for r in typed.collect()] == [(1, "x"), (None, "z")]
    assert R.sql_over_views(spark, "SELECT count(*) FROM t", t=df).first()[0] == 4


def test_column_helpers(spark):
    df = spark.createDataFrame([("k1 rest of it", "a>>>b>>>c", "05-Jan-1996")], "line string, msg string, d string")
    k, v = split_key_value(F.col("line"))
    row = df.select(k.alias("k"), v.alias("v"), strip_marker("msg").alias("m"), extract_year("d").alias("y"),
                    extract_year(F.lit("abc")).alias("bad"), stamp_message("msg", prefix="<", suffix=">").alias("w")).first()
    assert (row["k"], row["v"], row["m"], row["y"], row["bad"], row["w"]) == ("k1", "rest of it", "abc", 1996, 1900, "<a>>>b>>>c>")
    fw = spark.createDataFrame([("xx+012yy",)], "line string").select(*fixed_width("line", {"n": (2, 6, "int"), "t": (6, 8, "string")})).first()
    assert (fw["n"], fw["t"]) == (12, "yy")
    m = spark.sql("SELECT map('a', 1, 'b', 2) AS x, map('b', 3) AS y").select(merge_counts("x", "y").alias("m")).first()["m"]
    assert m == {"a": 1, "b": 5}


def test_sources(spark, tmp_path):
    assert from_rows(spark, [(1,)], "x int", repeat=3).count() == 3
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_text("one\ntwo\n")
    (tmp_path / "in" / "b.tmp").write_text("skip\n")
    lines = read_lines(spark, str(tmp_path / "in"), exclude=".*\\.tmp")
    assert sorted(r["line"] for r in lines.collect()) == ["one", "two"]
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string").write.partitionBy("p").saveAsTable("scan_probe_t")
    try:
        assert scan_table(spark, "scan_probe_t", ["id"], "p = 'b'").first()["id"] == 2
        (tmp_path / "none_yet").mkdir()
        stream = spark.readStream.schema("id int, p string").parquet(str(tmp_path / "none_yet"))
        stream_to_table(stream, "scan_probe_stream", str(tmp_path / "ckpt")).awaitTermination()
        assert spark.table("scan_probe_stream").count() == 0
    finally:
        spark.sql("DROP TABLE IF EXISTS scan_probe_t")
        spark.sql("DROP TABLE IF EXISTS scan_probe_stream")


def test_key_value_files_hold_small_and_large_numbers(spark, tmp_path):
    rows = [(1, "a"), (2**40, "b"), (-(2**40), "a"), (1, "a")]
    pairs = spark.createDataFrame(rows, "key bigint, value string").coalesce(1)
    for found in sequence_file_io(pairs, str(tmp_path / "pairs")):
        assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_command_line_runs_a_job(spark, sf_small, tmp_path):
    from eventworks.__main__ import main

    out = str(tmp_path / "hot")
    main(["plans.clickstream.hot_categories", sf_small, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == 10
