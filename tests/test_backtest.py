"""Splits, features, the forest and the metrics on small series built in the test."""

import math

import pytest
from pyspark.sql import functions as F

from tidyseries.operators import backtest as B

SMALL_FOREST = B.ForestSettings(num_trees=10, max_depth=4, seed=42, partitions=4)


def series(spark, areas=("A", "B", "C"), years=(2019, 2020, 2021), months=range(1, 13)):
    rows = [(a, y, f"m{m}", m, float(10 * i + m + (y - 2019))) for i, a in enumerate(areas)
            for y in years for m in months]
    return spark.createDataFrame(rows, "area string, year int, month string, month_num int, total double")


def scored(spark, totals, predictions):
    rows = [("A", 2020, f"m{i}", i, float(t), float(p)) for i, (t, p) in enumerate(zip(totals, predictions), 1)]
    return spark.createDataFrame(
        rows, "area string, year int, month string, month_num int, total double, prediction double")


def test_temporal_holdout_sizes_and_features(spark):
    tagged = B.temporal_holdout(series(spark))
    assert tagged.where("split = 'train'").count() == 72
    assert tagged.where("split = 'test'").count() == 36
    feats = B.assemble_features(tagged)
    assert {r[0] for r in feats.select("size").distinct().collect()} == {4 + 13 + 1}
    row = feats.where("area = 'A' and year = 2021 and month = 'm1'").first()
    assert list(row["values"]) == [1.0, 1.0, 2021.0]


def test_single_year_falls_back_to_hashed_split(spark):
    one = series(spark, areas=[f"A{i}" for i in range(40)], years=(2020,))
    tagged = B.temporal_holdout(one)
    n = tagged.count()
    test_share = tagged.where("split = 'test'").count() / n
    assert n == 480 and abs(test_share - 0.2) <= max(0.01, 3 / math.sqrt(n))
    again = B.random_split_fallback(one.repartition(7))
    assert tagged.exceptAll(again).count() == 0


def test_unseen_area_is_scored_through_the_extra_slot(spark):
    train = series(spark, years=(2019, 2020))
    test = series(spark, areas=("A", "Z"), years=(2021,))
    model = B.forest_fit(train, SMALL_FOREST)
    out = B.forest_predict(model, test)
    assert out.count() == 24
    lo, hi = train.agg(F.min("total"), F.max("total")).first()
    assert out.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    oh = B.one_hot_encode(train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    z = oh.where("area = 'Z'").select("area_slot", "area_size").distinct().collect()
    assert [tuple(r) for r in z] == [(3, 4)]


def test_forest_is_repeatable_across_partitionings(spark):
    train = series(spark, years=(2019, 2020))
    test = series(spark, years=(2021,))
    a = B.forest_predict(B.forest_fit(train.repartition(1), SMALL_FOREST), test)
    b = B.forest_predict(B.forest_fit(train.repartition(5), SMALL_FOREST), test)
    assert a.exceptAll(b).count() == 0
    trees = B.forest_trees(B.forest_fit(train, SMALL_FOREST))
    assert len(trees) == 10 and all(d <= 4 and n % 2 == 1 for _, n, d in trees)


def test_index_categories_ranks_by_frequency_then_text(spark):
    rows = [("A", 2020, "m", m, 1.0) for m in (1, 2, 11)] + [("B", 2020, "m", 2, 1.0), ("B", 2021, "m", 2, 1.0)]
    df = spark.createDataFrame(rows, "area string, year int, month string, month_num int, total double")
    idx = B.index_categories(df.withColumn("split", F.lit("train")))
    months = {r["label"]: r["index"] for r in idx.where("column_name = 'month_num'").collect()}
    assert months == {"2": 0.0, "1": 1.0, "11": 2.0, None: 3.0}
