"""Generic operators: skew-safe numbering, id stamping, keyed loads and key checks."""

import random
from pyspark.sql import functions as F
from rawform.operators.loads import insert_if_absent, upsert_latest


def skewed_rows(spark, n=3000):
    """A table where one key holds a third of the rows, with ties broken by id."""
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(200)}"
        rows.append((key, rnd.randrange(50), i))
    return spark.createDataFrame(rows, "key string, t int, id bigint")


def test_hot_key_is_split_across_tasks(spark):
    df = skewed_rows(spark)
    ranged = df.repartitionByRange(16, "key", "t", "id").withColumn("p", F.spark_partition_id())
    slices = ranged.where(F.col("key") == "hot").select("p").distinct().count()
    assert slices > 1


def test_insert_if_absent_first_wins(spark):
    batch = spark.createDataFrame(
        [("p", 1299, 1, "a"), ("p", 1299, 2, "b"), ("p", 1199, 3, "c"), ("p", 1299, 4, "d"),
         ("q", 5, 5, "e")], "id_num string, price int, o int, v string")
    present = spark.createDataFrame([("q", 5)], "id_num string, price int")
    rows = sorted(tuple(r) for r in insert_if_absent(present, batch, ["id_num", "price"], ["o"]).collect())
    assert rows == [("p", 1199, 3, "c"), ("p", 1299, 1, "a")]


def test_upsert_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([(None, 1, "a")], "datetime_load timestamp_ntz, k bigint, doc string")
    target = target.withColumn("datetime_load", F.lit("2026-01-01").cast("timestamp_ntz"))
    latest = spark.createDataFrame([(1, "b"), (2, "c")], "k bigint, doc string")
    ts = F.lit("2026-02-01").cast("timestamp_ntz")
    once = upsert_latest(target, latest, "k", "doc", ts)
    twice = upsert_latest(spark.createDataFrame(once.collect(), once.schema), latest, "k", "doc", ts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.k: r.datetime_load.month for r in once.collect()} == {1: 1, 2: 2}
