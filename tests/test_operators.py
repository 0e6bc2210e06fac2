"""Dense ids, global ranks, latest-per-key and ties, on generated rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import global_rank, latest_by_key, top_with_ties, with_dense_ids


def test_dense_ids_follow_total_order_for_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None, "c", ""]), rnd.random() if rnd.random() > 0.1 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double, i int")
    order = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last(), F.col("i").asc_nulls_last()]
    expected = {r.i: r.rid for r in df.select("i", F.row_number().over(Window.orderBy(*order)).alias("rid")).collect()}
    for parts in (1, 7, 33):
        got = with_dense_ids(df.repartition(parts), "rid", order, partitions=parts if parts > 1 else None)
        assert {r.i: r.rid for r in got.collect()} == expected
        assert got.schema["rid"].dataType.simpleString() == "int"


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert with_dense_ids(df, "id", [F.col("k")]).count() == 0


def test_global_rank_matches_sql_rank(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(i, rnd.randint(0, 40)) for i in range(2000)], "city int, total int")
    expected = {r.city: r.rk for r in df.select("city", F.rank().over(Window.orderBy(F.col("total").desc())).alias("rk")).collect()}
    got = global_rank(df.repartition(9), "rk", "total")
    assert {r.city: r.rk for r in got.collect()} == expected


def test_latest_by_key_orders_nan_high_and_null_low(spark):
    df = spark.createDataFrame(
        [("k", 1, float("nan")), ("k", 1, 5.0), ("k", 1, None), ("j", 1, None), ("j", 0, 9.0)], "key string, t int, v double"
    )
    got = {r.key: r.v for r in latest_by_key(df, ["key"], [F.col("t"), F.col("v")], ["v"]).collect()}
    assert str(got["k"]) == "nan" and got["j"] is None


def test_top_with_ties(spark):
    df = spark.createDataFrame(
        [("x", "a", 5.0), ("x", "b", 5.0), ("x", "c", 4.0), ("x", "d", 3.0), ("y", "e", 1.0)], "g string, n string, r double"
    )
    got = sorted((r.g, r.n, r.rank) for r in top_with_ties(df, ["g"], "r", 2, "rank").collect())
    assert got == [("x", "a", 1), ("x", "b", 1), ("y", "e", 1)]


def test_top_with_ties_keeps_null_groups_and_values(spark):
    df = spark.createDataFrame([(None, "a", 4.0), ("y", "b", None), ("y", "c", 2.0)], "g string, n string, r double")
    got = sorted((r.g or "", r.n, r.rank) for r in top_with_ties(df, ["g"], "r", 2, "rank").collect())
    assert got == [("", "a", 1), ("y", "b", 2), ("y", "c", 1)]
