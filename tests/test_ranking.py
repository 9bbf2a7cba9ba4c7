"""The distributed global row number equals a single-partition row_number, and
its whole-table totals equal plain aggregates."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from adcredit.functions.ranking import global_row_number


def test_global_row_number_matches_brute_force(spark):
    rng = random.Random(5)
    # Invented rows: repeated profits, NULL tags and NULL profits, unique (profit, tag) pairs.
    rows = []
    for i in range(400):
        profit = rng.choice([None, -5, 0, 3, 3, 10, rng.randint(-100, 100)])
        tag = None if i == 7 else f"t{i:03d}"
        rows.append((profit, tag, rng.choice([None, 0, 1, 2])))
    df = spark.createDataFrame(rows, "profit int, tag string, p90 int").repartition(7)
    got = global_row_number(
        df,
        [("profit", True), ("tag", False)],
        "place",
        totals={"p90_sum": F.sum("p90"), "nonzero": F.count(F.when(F.col("p90") != 0, F.lit(1)))},
    )
    brute = df.select(
        "*",
        F.row_number()
        .over(Window.orderBy(F.desc_nulls_last("profit"), F.asc_nulls_last("tag")))
        .alias("place"),
    )
    key = ["profit", "tag", "p90", "place"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, brute.select(*key).collect()), key=str
    )
    totals = {(r.p90_sum, r.nonzero) for r in got.select("p90_sum", "nonzero").collect()}
    expected = df.agg(F.sum("p90"), F.count(F.when(F.col("p90") != 0, F.lit(1)))).collect()[0]
    assert totals == {(expected[0], expected[1])}


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "profit int, tag string")
    assert global_row_number(df, [("profit", True), ("tag", False)]).count() == 0


def test_places_are_complete_over_many_partitions(spark):
    # Enough rows for several range slices of uneven size.
    df = spark.range(400_000).select(F.col("id").alias("tag"), (F.xxhash64("id") % 100_000).alias("profit"))
    keys = [("profit", True), ("tag", False)]
    got = global_row_number(df.repartition(16), keys, "place", {"all_profit": F.sum("profit")})
    plain = df.withColumn("expected", F.row_number().over(Window.orderBy(F.desc("profit"), "tag")))
    summary = got.join(plain.select("tag", "expected"), "tag").agg(
        F.count(F.lit(1)), F.min("place"), F.max("place"), F.sum((F.col("place") != F.col("expected")).cast("int"))
    )
    assert tuple(summary.first()) == (400_000, 1, 400_000, 0)
