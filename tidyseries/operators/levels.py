"""Finds when the monthly deaths of an area moved to a lastingly different level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 36


def level_starts(totals: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels begin that divide a series at the smallest cost.

    The cost is the squared distance of all months from the mean of their level,
    and a price for every level after the first, which grows with how much the
    series varies from month to month.  ``cost[end]`` is the smallest for the
    months before ``end``; the last level of that division begins at ``begin[end]``.
    """
    months = len(totals)
    if months < 2 * shortest:
        return [0]
    # Around their rounded mean whole numbers stay whole, and a series that never changes costs exactly 0.
    around = totals - np.round(totals.mean())
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (around, around ** 2))
    price = np.mean(np.diff(totals) ** 2) * np.log(months)
    cost, begin = np.full(months + 1, np.inf), np.zeros(months + 1, np.int64)
    cost[0] = -price
    for end in range(shortest, months + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        divided = cost[start] + price + spread
        begin[end] = divided.argmin()
        cost[end] = divided[begin[end]]
    starts = [int(begin[months])]
    while starts[-1]:
        starts.append(int(begin[starts[-1]]))
    return starts[::-1]


def level_shifts(series: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(area, level, year, month_num, months, mean)``: the levels of each area's series, by their first month.

    ``series`` is a stored table of monthly totals.  Every area's series runs from the
    earliest to the latest month of all areas; months without a row count as 0.
    A level lasts at least ``shortest`` months.  An area has one row per
    month, so the groups that meet in a task are bounded by the calendar.
    """
    month = F.col("year") * 12 + F.col("month_num") - 1
    rows = series.select("area", month.alias("month"), "total")
    first, last = rows.agg(F.min("month"), F.max("month")).first()

    def levels(area: tuple, own: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros(last - first + 1)
        np.add.at(totals, own["month"].to_numpy() - first, own["total"].to_numpy())
        starts = np.array(level_starts(totals, shortest))
        months = np.diff(np.append(starts, len(totals)))
        year, month_num = np.divmod(first + starts, 12)
        return pd.DataFrame({"area": area[0], "level": np.arange(len(starts)) + 1, "year": year, "month_num": month_num + 1,
                             "months": months, "mean": np.add.reduceat(totals, starts) / months})

    return rows.groupBy("area").applyInPandas(
        levels, "area string, level int, year int, month_num int, months int, mean double")
