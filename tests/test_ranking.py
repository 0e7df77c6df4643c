import math

from pyspark.sql import functions as F

from filingscope.operators.ranking import hash_split, top_k


def test_hash_split_sizes_and_partition_independence(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(10)], "id string")
    a = {r["id"]: r["split"] for r in hash_split(df, F.col("id")).collect()}
    b = {r["id"]: r["split"] for r in hash_split(df.repartition(7), F.col("id")).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == 3
    import hashlib

    order = sorted(a, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert {i for i in order[:3]} == {i for i, v in a.items() if v == "test"}


def test_hash_split_large_counts(spark):
    df = spark.range(1001).select(F.col("id").cast("string").alias("id"))
    n_test = hash_split(df, F.col("id")).where("split = 'test'").count()
    assert n_test == math.ceil(0.25 * 1001)


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1)], "g string, t string, n int")
    got = [(r["g"], r["rank"], r["t"]) for r in top_k(df, ["g"], [F.col("n").desc(), F.col("t")], 2).orderBy("g", "rank").collect()]
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]
