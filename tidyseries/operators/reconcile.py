"""Makes the counts of crosstab exports agree with the subtotals published beside them.

Exports carry ``Total`` columns and records that need not add up with their
areas, sexes and ages.  The detail counts of each file and month are scaled to
one published subtotal after the other, over and over, until all of them hold
(iterative proportional fitting): this changes the counts as little as the
subtotals allow, and zeros stay zero.

Subtotals of one month never bind another.  The months of a file are fitted side
by side, and a large file is split into groups of years.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C

LABELS = ("sex", "age_group", "area")
#: Fitting ends when a round changes no count by more than this share of it, or after so many rounds.
TOLERANCE = 1e-9
ROUNDS = 500
#: A file with more cells than this is fitted in several groups of years.
CELLS_PER_GROUP = 2_000_000

RECONCILED = "file_id long, year int, month string, sex string, age_group string, area string, deaths long, fitted double"


def fit_to_subtotals(labels: list[np.ndarray], deaths: np.ndarray, months: np.ndarray | None = None) -> np.ndarray:
    """The fitted count of each row; ``labels`` are its sex, age group and area.

    ``months`` numbers the month of each row, if there are several.

    A row with a ``Total`` label is a subtotal and gets the sum of the fitted
    counts below it.  Subtotals of zero bind nothing: exports leave cells blank.
    Where subtotals contradict each other, the coarser one holds.
    """
    codes, totals = [], []
    for column in labels:
        distinct, code = np.unique(column, return_inverse=True)
        codes.append(code)
        totals.append((distinct == C.SUBTOTAL_LABEL)[code])
    pattern = sum(total.astype(int) << i for i, total in enumerate(totals))
    detail = pattern == 0
    fitted = np.where(detail, deaths, 0).astype(float)
    kinds = []
    for kind in sorted(set(pattern[~detail].tolist()), key=lambda kind: (kind.bit_count(), kind)):
        # Rows with equal labels, those aside that this kind of subtotal sums over, belong together.
        group = np.zeros(len(deaths), np.int64) if months is None else months.astype(np.int64)
        for i, code in enumerate(codes):
            if not kind >> i & 1:
                group = group * (code.max() + 1) + code
        group = np.unique(group, return_inverse=True)[1]
        own = pattern == kind
        published = np.bincount(group[own], deaths[own], group.max() + 1)
        kinds.append((own, group, published))
    months = np.zeros(len(deaths), np.int64) if months is None else months
    open_months = np.ones(months.max(initial=0) + 1, bool)
    for _ in range(ROUNDS):
        before = fitted.copy()
        for _, group, published in kinds:
            summed = np.bincount(group[detail], fitted[detail], len(published))
            factor = np.divide(published, summed, out=np.ones(len(published)), where=(published > 0) & (summed > 0))
            fitted[detail] *= np.where(open_months[months[detail]], factor[group[detail]], 1.0)
        # A month is left as it is once it has settled, whatever the others of its file still need.
        open_months[:] = False
        open_months[months[~np.isclose(fitted, before, rtol=TOLERANCE, atol=0)]] = True
        if not open_months.any():
            break
    for own, group, published in kinds:
        fitted[own] = np.bincount(group[detail], fitted[detail], len(published))[group[own]]
    return fitted


def _fit(cells: pa.Table) -> pa.Table:
    labels = [cells[name].to_numpy().astype(str) for name in LABELS]
    years, months = (np.unique(column, return_inverse=True)[1] for column in (cells["year"].to_numpy(), cells["month"].to_numpy().astype(str)))
    fitted = fit_to_subtotals(labels, cells["deaths"].to_numpy(), years * (months.max() + 1) + months)
    return cells.drop_columns(["_years"]).append_column("fitted", pa.array(fitted))


def subtotal_reconciliation(lines: DataFrame) -> DataFrame:
    """``(file_id, year, month, sex, age_group, area, deaths, fitted)`` of every positive count of all exports.

    ``deaths`` is the delivered count; ``fitted`` the count that agrees with the
    published subtotals.  Rows with a ``Total`` label are these subtotals: one
    whose ``fitted`` differs from ``deaths`` contradicts a coarser subtotal, or
    has no counts below it.  A record that repeats another with all its counts
    counts once, since subtotals leave out such copies.  Columns without a usable year are
    left out.
    """
    layouts = C.stored_layouts(lines)
    # Whole records are dealt out once, by file; a large file goes to several tasks, each of which takes some of its years.
    groups = F.ceil(F.col("width").cast("double") * F.col("last_line") / CELLS_PER_GROUP).cast("int")
    kept = C.kept_records(C.data_records(lines, layouts, "last_line", "width").withColumn("_record", F.xxhash64("values"))).select(
        "file_id", "_record", "sex", "age_group", "counts", *C.LAYOUT_ARRAYS, groups.alias("_groups"),
        F.explode(F.sequence(F.lit(0), F.greatest(groups, F.lit(1)) - 1)).alias("_years"))
    cells = (C.record_cells(kept.repartition(C.comparing_tasks(layouts), "file_id", "_years"), "_record", "_groups", "_years")
             .where("deaths > 0 AND year IS NOT NULL AND (_groups <= 1 OR pmod(year, _groups) = _years)"))
    once = cells.groupBy("file_id", "_years", "year", "month", *LABELS, "pos", "_record").agg(F.max("deaths").alias("deaths"))
    counts = once.groupBy("file_id", "_years", "year", "month", *LABELS).agg(F.sum("deaths").cast("bigint").alias("deaths"))
    return counts.groupBy("file_id", "_years").applyInArrow(_fit, RECONCILED)
