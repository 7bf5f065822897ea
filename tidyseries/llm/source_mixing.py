"""Mixes the sources of a corpus to target weights under one token budget.

The sources are the leaves of a tree, by default domain, language, source.
The budget flows down from the root: the children of a node share what it
gets by their weights.  A child takes no more than its documents give in
``max_epochs`` passes; what it leaves goes to its siblings by their weights,
and only what none of them can take goes up to the siblings of the parent.

A leaf repeats all its documents for every whole pass that its budget pays
for.  The rest pays for the first documents of one more pass, in an order that
the seed and the pass decide.  Whole documents are not shuffled: sorted ids and
sizes give each leaf the last document of its partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.llm.running_totals import running_totals
from tidyseries.session import WorkTables, materialize

LEVELS = ("domain", "lang", "source")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, at least 1: close to what byte-pair encodings give for prose."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """The node's weight; nodes that are not listed weigh 1."""
    own = F.lit(1.0)
    for names, weight in weights.items():
        if len(names) == len(path):
            same = F.lit(True)
            for level, name in zip(path, names):
                same &= F.col(level).eqNullSafe(F.lit(name))
            own = F.when(same, F.lit(float(weight))).otherwise(own)
    return own


def _shared_out(nodes: DataFrame, parent: list[str], order: list[str]) -> DataFrame:
    """Splits ``given``, the parent's budget, among siblings by ``weight``, none beyond its ``limit``.

    Siblings that reach their limits first, by limit over weight, take them;
    the others share what is left.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    fullest = siblings.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), *order)
    before = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") * F.col("_weights") <= (F.col("given") - F.col("_before")) * F.col("weight")
    taken = F.sum(F.when(F.col("_full"), F.col("limit")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    rest = F.try_divide((F.col("given") - F.col("_taken")) * F.col("weight"), F.col("_open"))
    return (nodes.withColumns({"_before": before, "_weights": weights})
            .withColumn("_full", full & (F.col("weight") > 0))
            .withColumns({"_taken": taken, "_open": open_weight})
            .withColumn("budget", F.when(F.col("_full"), F.col("limit")).otherwise(F.coalesce(rest, F.lit(0.0))))
            .drop("_before", "_weights", "_full", "_taken", "_open", "given"))


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    same = F.lit(True)
    for name in names:
        same &= left[name].eqNullSafe(right[f"_{name}"])
    return same


def _renamed(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"_{name}" for name in names})


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget: float, max_epochs: int) -> DataFrame:
    """The tokens that each leaf of ``leaves (levels..., tokens)`` gets of ``budget``, as column ``budget``."""
    leaves = leaves.withColumn("limit", F.col("tokens") * F.lit(float(max_epochs)))
    above = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("limit").alias("limit"), F.sum("tokens").alias("tokens"))
        if above is None:
            nodes = nodes.withColumn("given", F.lit(float(budget)))
        else:
            up = _renamed(above.select(*parent, F.col("budget").alias("given")), parent)
            nodes = nodes.join(up, _same(nodes, up, parent)).drop(*[f"_{name}" for name in parent])
        above = _shared_out(nodes.withColumn("weight", _weight(path, weights)), parent, path)
    return above.select(*levels, "tokens", "budget")


def mix_sources(documents: DataFrame, weights: dict[tuple[str, ...], float], *, levels: tuple[str, ...] = LEVELS,
                budget: int | None = None, max_epochs: int = 4, seed: int = 42) -> DataFrame:
    """Rows of ``documents (doc_id, text, levels..., ...)``, each once per pass that takes it, with its ``epoch`` from 0.

    ``weights`` maps paths of the tree, such as ``("web",)`` or ``("web", "en")``,
    to weights among siblings; a weight of 0 leaves a node out, and nodes that
    are not listed weigh 1.  ``budget`` is in estimated tokens; by default it is
    the corpus itself.  A leaf misses its budget by less than one document.
    Null labels are a leaf of their own, null texts count as one token, and
    rows that repeat a doc_id within a leaf are taken or left together.  A column
    named ``epoch`` is replaced.
    """
    spark, levels, documents = documents.sparkSession, list(levels), documents.drop("epoch")
    with WorkTables(spark, "mixing") as tables:
        sizes = documents.select(*levels, "doc_id", estimated_tokens(F.col("text")).alias("size"))
        leaves = tables.store(sizes.groupBy(*levels).agg(F.sum("size").alias("tokens")), "leaves")
        if budget is None:
            budget = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
        plan = tables.store(leaf_budgets(leaves, levels, weights, budget, max_epochs)
                            .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                            .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                            .select(*levels, "epochs", "rest"), "plan")
        of = _renamed(plan, levels)
        drawn = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id"))
        items = (sizes.join(of, _same(sizes, of, levels)).where("rest >= 0.5")
                 .select(*levels, "doc_id", "size", "rest", drawn.alias("drawn")))
        laid = tables.store(running_totals(items, [*levels, "drawn", "doc_id"], {"before": "size"}, tables), "laid")
        starts = _renamed(laid.groupBy(*levels).agg(F.min("before").alias("start")), levels)
        last = (laid.join(starts, _same(laid, starts, levels))
                .where(F.col("before") - F.col("start") + F.col("size") / 2 <= F.col("rest"))
                .groupBy(*levels).agg(F.max("drawn").alias("last")))
        last = _renamed(last, levels)
        cuts = materialize(plan.join(last, _same(plan, last, levels), "left")
                           .select(*[F.col(name).alias(f"_{name}") for name in levels],
                                   F.col("epochs").alias("_epochs"), F.col("last").alias("_last")), "mix-plan")
    drawn = F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("doc_id"))
    times = (F.col("_epochs") + F.when(drawn <= F.col("_last"), 1).otherwise(0)).cast("int")
    return (documents.join(cuts, _same(documents, cuts, levels)).withColumn("_times", times).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select(*[documents[name] for name in documents.columns], "epoch"))
