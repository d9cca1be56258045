"""Where monthly series change their course: segments with a straight line each.

Every series is cut where the squared distances from its segments' own least-squares lines,
with a price per segment, are least in total. Series are independent and short, as the
calendar bounds them, so Spark deals them out and each is solved as a whole.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import month_from_parts
from lendmart.operators.series import select_slice

SERIES_KEY = ("measure_code", "sex_code", "age_code", "region_code")
SHORTEST_SEGMENT = 12
# Segmentation runs in Python workers: ship this module's code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def line_costs(values: np.ndarray) -> np.ndarray:
    """For every first and last value the sum of squared distances of the values between them
    from their least-squares line."""
    n = len(values)
    x, y = np.arange(n, dtype=float) - (n - 1) / 2, values - values.mean()
    sums = [np.append(0, np.cumsum(v)) for v in (np.ones(n), x, y, x * x, x * y, y * y)]
    count, sx, sy, sxx, sxy, syy = (s[None, 1:] - s[:-1, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, along = sxx - sx * sx / count, sxy - sx * sy / count
        costs = syy - sy * sy / count - np.where(spread > 0, along * along / spread, 0)
    return np.maximum(costs, 0)


def segment_starts(values: np.ndarray, shortest: int = SHORTEST_SEGMENT) -> list[int]:
    """The first place of each segment in the best cut. Equal totals go to fewer segments, then
    to earlier starts; a series of fewer than two shortest segments is one."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    noise = float(np.mean(np.diff(values, 2) ** 2)) / 6
    price, costs = 3 * np.log(n) * noise, line_costs(values)
    # What rounding leaves of an exact fit is no reason to cut.
    slack = 1e-9 * max(float(np.sum((values - values.mean()) ** 2)), 1e-300)
    best: list = [(0.0, 0, ())] + [None] * n  # by number of values: total, segments, starts
    for end in range(shortest, n + 1):
        for start in (0, *range(shortest, end - shortest + 1)):
            if best[start] is None:
                continue
            total, segments, starts = best[start]
            new = (total + costs[start, end - 1] + price, segments + 1, (*starts, start))
            held = best[end]
            if held is None or new[0] < held[0] - slack or (new[0] <= held[0] + slack and new[1:] < held[1:]):
                best[end] = new
    return list(best[n][2])


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    values = series["value"].to_numpy(float)
    starts = segment_starts(values)
    rows = [(*series.iloc[0][list(SERIES_KEY)], series["month"].iloc[a], series["month"].iloc[b - 1], b - a, values[a:b].mean())
            for a, b in zip(starts, [*starts[1:], len(values)])]
    return pd.DataFrame(rows, columns=[*SERIES_KEY, "first_month", "last_month", "value_count", "mean_value"])


def series_breaks(labour: DataFrame) -> DataFrame:
    """The segments of every seasonally adjusted monthly series of the curated labour force
    table: first and last month, number of values and their mean. Months without a value are skipped."""
    monthly = select_slice(labour, {"freq_code": "M", "adjustment_type_label": "Seasonally Adjusted"})
    month = month_from_parts(F.col("period_year"), F.col("period_month"))
    values = monthly.withColumn("month", month).where("month IS NOT NULL").groupBy(*SERIES_KEY, "month").agg(
        F.max("obs_value").cast("double").alias("value"))
    return values.groupBy(*SERIES_KEY).applyInPandas(
        _segments, ", ".join(f"{c} string" for c in SERIES_KEY) + ", first_month date, last_month date, value_count long, mean_value double")
