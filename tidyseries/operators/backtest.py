"""Backtesting a random-forest model of monthly totals per area.

The monthly series is built from tidy counts: area and month trimmed of
U+0020 spaces, only exact Spanish month names, deaths summed per (area,
year, month) as a ``double`` total.  The latest year is held out as the test
set even when partial; earlier years train the model.  When that leaves a
side empty (a single year), rows are split about 80/20 by a hash of their
keys and a seed, so the split does not depend on partitioning.

Features are the area and the month number as categories (indexed by
training frequency, one extra index for labels unseen in training, one-hot
encoded) plus the unscaled year.  The series has one row per area, year and
month, so its size is bounded by the label sets, not by the raw data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.functions.calendar import MONTH_NAMES, month_number
from tidyseries.functions.text import trim_spaces

SEED = 42
TEST_FRACTION = 0.2
NUM_TREES = 100
MAX_DEPTH = 10
FIT_PARTITIONS = 8
SERIES_KEYS = ["area", "year", "month"]
CATEGORY_COLUMNS = ("area", "month_num")


def monthly_series(facts: DataFrame) -> DataFrame:
    """``(area, year, month, month_num, total double)`` for exact month names only."""
    m = (facts.withColumn("area", trim_spaces("area"))
              .withColumn("month", trim_spaces("month"))
              .withColumn("month_num", month_number("month"))
              .where(F.col("month_num").isNotNull()))
    return m.groupBy("area", "year", "month", "month_num").agg(
        F.sum("deaths").cast("double").alias("total")).select(
        "area", F.col("year").cast("int").alias("year"), "month", "month_num", "total")


def months_after(series: DataFrame, year: int, month_num: int, months: int = 12) -> DataFrame:
    """Rows without a total for every area of the series and each month after the given one."""
    ahead = [divmod(year * 12 + month_num + i, 12) for i in range(months)]
    labels = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(MONTH_NAMES[m]).alias("month"),
                                F.lit(m + 1).alias("month_num")) for y, m in ahead])
    return series.select("area").distinct().select("area", F.inline(labels)).withColumn(
        "total", F.lit(None).cast("double"))


def hashed_test_flag(keys: list[str], seed: int = SEED, fraction: float = TEST_FRACTION):
    """True for about ``fraction`` of rows, decided by a 64-bit hash of the keys and the seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return u < F.lit(fraction)


def random_split_fallback(series: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Tags every row 'train' or 'test', about 80/20, repeatably from its keys and the seed."""
    return series.withColumn("split", F.when(hashed_test_flag(SERIES_KEYS, seed, fraction), "test").otherwise("train"))


def temporal_holdout(series: DataFrame, seed: int = SEED) -> DataFrame:
    """Tags rows of the latest year 'test' and earlier years 'train'; falls back to a hashed split.

    The latest year is a single scalar, found with one small aggregate.
    """
    latest = series.agg(F.max("year")).first()[0]
    tagged = series.withColumn("split", F.when(F.col("year") == F.lit(latest), "test").otherwise("train"))
    if latest is None or tagged.where(F.col("split") == "train").limit(1).count() == 0:
        return random_split_fallback(series, seed)
    return tagged


def checked_sides(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows; raises a clear error when either side is empty."""
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    for name, side in (("training", train), ("test", test)):
        if side.limit(1).count() == 0:
            raise ValueError(f"the backtest has no {name} rows; the monthly series is empty or too small")
    return train, test


def _category_labels(df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(
        F.struct(F.lit("area").alias("column_name"), F.col("area").alias("label")),
        F.struct(F.lit("month_num").alias("column_name"), F.col("month_num").cast("string").alias("label")),
    )).alias("c")).select("c.*")


def index_categories(tagged: DataFrame) -> DataFrame:
    """Training labels of area and month number ranked by frequency (ties by label as text).

    One extra row per column (label NULL, frequency 0) holds the index shared
    by labels unseen in training.  The ranking runs over distinct labels only.
    """
    train = tagged.where(F.col("split") == "train")
    freq = _category_labels(train).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("label"))
    ranked = freq.withColumn("index", (F.row_number().over(w) - 1).cast("double"))
    extra = freq.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("index")).select(
        "column_name", F.lit(None).cast("string").alias("label"), F.lit(0).cast("bigint").alias("frequency"), "index")
    return ranked.unionByName(extra)


def one_hot_encode(tagged: DataFrame) -> DataFrame:
    """The one-hot slot and block size of the area and month category of every series row.

    A block has one slot per training label plus one shared by unseen
    labels.  The two block sizes are read once from the small index table.
    """
    idx = index_categories(tagged)
    sizes = {r["column_name"]: int(r["index"]) for r in
             idx.where(F.col("label").isNull()).select("column_name", "index").collect()}
    ka, km = sizes.get("area", 0), sizes.get("month_num", 0)
    slots = idx.where(F.col("label").isNotNull())
    area = slots.where(F.col("column_name") == "area").select(
        F.col("label").alias("area"), F.col("index").cast("int").alias("area_slot"))
    month = slots.where(F.col("column_name") == "month_num").select(
        F.col("label").alias("_month_label"), F.col("index").cast("int").alias("month_slot"))
    rows = tagged.select("area", "year", "month", "month_num", "split").withColumn(
        "_month_label", F.col("month_num").cast("string"))
    out = rows.join(area, "area", "left").join(month, "_month_label", "left")
    return out.select(
        "area", "year", "month", "split",
        F.coalesce("area_slot", F.lit(ka)).cast("int").alias("area_slot"),
        F.lit(ka + 1).cast("int").alias("area_size"),
        F.coalesce("month_slot", F.lit(km)).cast("int").alias("month_slot"),
        F.lit(km + 1).cast("int").alias("month_size"))


def assemble_features(tagged: DataFrame) -> DataFrame:
    """Sparse feature vectors: area block, month block, then the unscaled year."""
    oh = one_hot_encode(tagged)
    size = F.col("area_size") + F.col("month_size") + F.lit(1)
    indices = F.array(F.col("area_slot"), F.col("area_size") + F.col("month_slot"), size - 1)
    values = F.array(F.lit(1.0), F.lit(1.0), F.col("year").cast("double"))
    return oh.select("area", "year", "month", size.cast("int").alias("size"),
                     indices.cast("array<int>").alias("indices"), values.alias("values"))


# The series columns a scored or featured table is cut back to for output.
OUTPUT_COLUMNS = ("area", "year", "month", "month_num", "total")


def project_columns(df: DataFrame, names: tuple[str, ...] | list[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Keeps the named columns, in that order, dropping model intermediates such as feature vectors."""
    return df.select(*names)


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED
    partitions: int = FIT_PARTITIONS


def forest_pipeline(settings: ForestSettings = ForestSettings()) -> Pipeline:
    """Indexers, one-hot encoder, assembler and the random-forest regressor."""
    indexer = StringIndexer(inputCols=["area", "month_num"], outputCols=["area_idx", "month_idx"],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=["area_idx", "month_idx"], outputCols=["area_vec", "month_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["area_vec", "month_vec", "year"], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="total", predictionCol="prediction",
                                   numTrees=settings.num_trees, maxDepth=settings.max_depth,
                                   seed=settings.seed)
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def stable_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Fixed partitioning and row order, so a seeded fit sees the same rows in the same places."""
    return df.repartition(partitions, *SERIES_KEYS).sortWithinPartitions(*SERIES_KEYS, "month_num")


def forest_fit(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fits the pipeline on the training rows only."""
    return forest_pipeline(settings).fit(stable_layout(train, settings.partitions))


def forest_trees(model: PipelineModel) -> list[tuple[int, int, int]]:
    """``(tree, nodes, depth)`` for every tree of the fitted forest (model metadata)."""
    forest = model.stages[-1]
    return [(i, t.numNodes, t.depth) for i, t in enumerate(forest.trees)]


def forest_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scores rows; the prediction is the mean of the trees' outputs, not rounded."""
    return project_columns(model.transform(rows), (*OUTPUT_COLUMNS, "prediction"))
