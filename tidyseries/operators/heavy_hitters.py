"""Approximate top areas in one bounded-memory pass (weighted Misra-Gries).

Every task folds its rows into a summary of at most ``capacity`` counters:
when a summary grows past the capacity, the (capacity+1)-th largest count
is subtracted from every counter and counters that drop to zero or below
are removed.  The memory of every task is bounded by the capacity whatever the
number of areas.  An estimate undercounts its true total by at most what a
task has subtracted, summed over the tasks; every summary carries that loss.
Where it is too large for the stated error, the exact totals are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.operators.ordering import top_k
from tidyseries.operators.reports import area_totals
from tidyseries.operators.rollups import known_months
from tidyseries.session import WorkTables, materialize

CAPACITY = 10_000
TOP_K = 15
MAX_ERROR = 0.01


def _prune(counts: pd.Series, capacity: int) -> tuple[pd.Series, float]:
    """The counters that stay, and what each of them has lost."""
    if len(counts) <= capacity:
        return counts, 0.0
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0], float(cut)


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, lost = pd.Series(dtype="float64"), 0.0
        for batch in batches:
            part = batch.groupby("area", sort=False)["deaths"].sum().astype("float64")
            counts, cut = _prune(counts.add(part, fill_value=0.0), capacity)
            lost += cut
        yield pd.DataFrame({"area": counts.index.astype(object), "estimate": counts.to_numpy(), "lost": 0.0})
        yield pd.DataFrame({"area": [None], "estimate": [None], "lost": [lost]})
    return run


def approx_top_areas(facts: DataFrame, k: int = TOP_K, capacity: int = CAPACITY,
                     max_error: float = MAX_ERROR) -> DataFrame:
    """The ``k`` areas with the largest totals, each within ``max_error`` of the truth: ``(area, estimate, position)``."""
    rows = known_months(facts).select("area", F.col("deaths").cast("double").alias("deaths"))
    with WorkTables(facts.sparkSession, "approx-top-areas") as work:
        summaries = work.store(rows.mapInPandas(_summarize(capacity), "area string, estimate double, lost double"),
                               "summaries")
        merged = (summaries.where("estimate is not null").groupBy("area").agg(F.sum("estimate").alias("estimate")))
        ranked = materialize(_ranked(merged, k), "approx-top-areas")
        lost = summaries.agg(F.sum("lost")).first()[0] or 0.0
    found, smallest = ranked.agg(F.count("*"), F.min("estimate")).first()
    if lost and (found < k or lost > max_error * smallest):
        return _ranked(area_totals(facts).select("area", F.col("total").cast("double").alias("estimate")), k)
    return ranked


def _ranked(totals: DataFrame, k: int) -> DataFrame:
    top = top_k(totals, k, [F.desc("estimate"), F.asc("area")])
    return top.select("area", "estimate", F.col("position").cast("int").alias("position"))
