"""Generic building blocks on small invented frames."""

import pytest
from pyspark.sql import functions as F
from vaultwright.operators import relational as R


def test_select_and_flatten(spark):
    df = spark.createDataFrame([(1, ("T", "u"), "x"), (2, None, "y")], "id long, origin struct<name:string,url:string>, z string")
    out = R.flatten_struct(df, "origin", ["name", "url"])
    assert out.columns == ["id", "z", "origin_name", "origin_url"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "x", "T", "u"), (2, "y", None, None)]
    assert R.select_columns(df, ["z", "id"], rename={"z": "zed"}).columns == ["zed", "id"]
    with pytest.raises(R.MissingColumnError):
        R.select_columns(df, ["id", "nope"])


def test_full_outer_merge_keeps_null_keys_apart(spark):
    a = spark.createDataFrame([("T", 2), (None, 1)], "k string, a long")
    b = spark.createDataFrame([("T", 5), (None, 3), ("L", 1)], "k string, b long")
    got = sorted((r.k or "~", r.a, r.b) for r in R.full_outer_merge(a, b, "k", {"a": 0, "b": 0}).collect())
    assert got == [("L", 0, 1), ("T", 2, 5), ("~", 0, 3), ("~", 1, 0)]


def test_counts_and_max(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", None), ("a", "y")], "k string, v string")
    assert {r.k: r.v for r in R.group_max(df, "k", "v").collect()} == {"a": "y", "b": None}
    assert tuple(R.global_count(df.limit(0), {"n": None, "x": F.col("v") == "x"}).first()) == (0, 0)
    assert R.distinct_rows(df.unionByName(df)).count() == 4
    assert spark.range(1).select(R.zero_fill_add(F.lit(None).cast("int"), F.lit(2))).first()[0] == 2
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        R.cast_columns(spark.createDataFrame([(3_000_000_000,)], "id long"), {"id": "int"}).collect()


def test_ranks_leave_gaps(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 0)], "k string, n int")
    got = {r.k: r.rank for r in R.rank_descending(df, "n", "rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}
