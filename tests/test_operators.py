import pytest
from pyspark.sql import functions as F

from masterkit.operators.ids import assign_ids
from masterkit.operators.keys import KeyPart
from masterkit.operators.relational import concat_distinct, flag_present, one_row_per_key, remap_foreign_key, skew_safe_join
from tests.helpers import collect


def test_assign_ids_consecutive_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    for parts in (1, 3, 16):
        out = assign_ids(df, ["k"], 100, num_partitions=parts).toPandas().sort_values("k")
        assert list(out["id"]) == list(range(101, 5101))


@pytest.mark.parametrize("lefts,rights", [(3, 600), (600, 3), (70, 80), (600, 1)])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_equals_plain_join(spark, lefts, rights, how):
    left = spark.createDataFrame([(i, "hot") for i in range(lefts)] + [(1000 + i, f"c{i}") for i in range(60)] + [(99, None)], "lid int, lk string")
    right = spark.createDataFrame([(j, "hot") for j in range(rights)] + [(1000 + j, f"c{j}") for j in range(0, 60, 3)] + [(98, None)], "rid int, rk string")
    salted = skew_safe_join(left, right, "lk", "rk", how, pairs_per_task=100, left_salt=["lid"], right_salt=["rid"])
    plain = left.join(right, left["lk"] == right["rk"], how)
    assert collect(salted, ["lid", "rid"]) == collect(plain, ["lid", "rid"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = salted.where("lk = 'hot'").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 3 and tasks.max() < lefts * rights / 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_compares_each_spelling_once(spark, how):
    names = ["Ibu", "IBU ", "ibü", "ibu", "Zinc", " ibu", "", None]
    left = spark.createDataFrame([(i, n) for i, n in enumerate(names * 3)], "lid int, l string").withColumn("lk", F.collate("l", "UNICODE_CI_AI_RTRIM"))
    right = spark.createDataFrame([(i, n) for i, n in enumerate(["ibu", "Ibü", "IBU", "ibu", " ", None, "Iron"])], "rid int, r string").withColumn("rk", F.collate("r", "UNICODE_CI_AI_RTRIM"))
    joined = skew_safe_join(left, right, "lk", "rk", how, pairs_per_task=20, left_salt=["lid"], right_salt=["rid"])
    assert joined.columns == ["lid", "l", "lk", "rid", "r", "rk"]
    assert collect(joined, ["lid", "rid"]) == collect(left.join(right, left["lk"] == right["rk"], how), ["lid", "rid"])
    # Rows are hashed, sorted and joined by plain text.
    assert "collationkey" not in joined._jdf.queryExecution().executedPlan().toString().lower()


def test_one_row_per_key_and_flags(spark):
    df = spark.createDataFrame([(3, "A "), (1, "a"), (2, None), (4, None)], "id long, k string")
    out = collect(one_row_per_key(df, [KeyPart("k", "UNICODE_CI_AI_RTRIM")], ["id"], "n"), ["id", "n"])
    assert out == [(1, 2), (2, 2)]
    master = spark.createDataFrame([("A", "x"), ("a", "x"), (None, "y")], "k string, v string")
    flags = flag_present(df, master, [KeyPart("k", "UNICODE_CI_AI_RTRIM", False)], "found", "matches")
    assert collect(flags, ["id", "found", "matches"]) == [(1, True, 2), (2, False, 0), (3, True, 2), (4, False, 0)]


def test_concat_distinct_and_remap(spark):
    df = spark.createDataFrame([("b", "Zinc"), ("b", "alum"), ("b", "alum"), ("b", "Bor")], "k string, v string")
    r = concat_distinct(df, ["k"], "v", ", ", 9).first()
    assert r["v"] == "Bor, Zinc" and r["v_count"] == 3 and r["v_truncated"]
    ids = spark.createDataFrame([(1,), (2,), (3,)], "pid long")
    xw = spark.createDataFrame([(10, 1), (7, 1), (1, 2)], "new_id long, old_id long")
    out = collect(remap_foreign_key(ids, "pid", xw, mapped_col="m"), ["pid", "m"])
    assert out == [(1, True), (3, False), (7, True)]
