"""Column dependencies against brute force, and breaks of series against exhaustive search."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from lendmart.operators import breaks, dependencies
from lendmart.plans import jobs
from lendmart.session import checkpoint_root


def brute_dependencies(rows: list[tuple], most: int) -> set:
    width, found = len(rows[0]), set()
    for size in range(most + 1):
        for x in combinations(range(width), size):
            for a in set(range(width)) - {*x}:
                part = lambda row: tuple(row[c] for c in x)
                if len({part(r) for r in rows}) == len({(part(r), r[a]) for r in rows}) and not any(b == a and {*y} < {*x} for y, b in found):
                    found.add((x, a))
    return found


@pytest.mark.parametrize("sampled_rows", [1, 7, 10_000])
def test_dependencies_equal_brute_force(spark, sampled_rows):
    checkpoint_root(spark)
    draw = random.Random(sampled_rows)
    rows = []
    for _ in range(40):
        a, b, c = draw.choice("pqr"), draw.choice([None, "x", "X", "x "]), draw.choice("12345")
        rows.append((a, a.upper(), b, c, draw.choice("uv"), "same", None, f"{b}{c}"))
    table = spark.createDataFrame(rows + rows[:5], ", ".join(f"k{i} string" for i in range(8)))
    assert set(dependencies.minimal_dependencies(table, 3, sampled_rows)) == brute_dependencies(rows, 3)


def test_dependencies_are_named(spark):
    table = spark.createDataFrame([("1", "x", "p"), ("2", "x", "q"), ("3", "x", "q")], "a string, b string, c string")
    found = dependencies.column_dependencies({"t": table, "none": table.limit(0)}).collect()
    assert {tuple(r) for r in found} == {("t", "", "b"), ("t", "a", "c"), ("none", "", "a"), ("none", "", "b"), ("none", "", "c")}


def best_cut(values: np.ndarray, shortest: int) -> list[int]:
    n, noise = len(values), np.mean(np.diff(values, 2) ** 2) / 6
    cuts = [c for k in range(n // shortest) for c in combinations(range(shortest, n - shortest + 1), k)
            if all(b - a >= shortest for a, b in zip((0, *c), (*c, n)))]

    def cost(cut):
        total = 3 * np.log(n) * noise * (len(cut) + 1)
        for a, b in zip((0, *cut), (*cut, n)):
            line = np.polyfit(np.arange(a, b), values[a:b], 1)
            total += np.sum((values[a:b] - np.polyval(line, np.arange(a, b))) ** 2)
        return total

    return [0, *min(cuts, key=cost)]


def test_breaks_equal_exhaustive_search():
    draw = np.random.default_rng(4)
    for n in (24, 30, 37, 41):
        values = np.where(np.arange(n) < n // 2, np.arange(n) * 0.5, 30 - np.arange(n)) + draw.normal(0, 0.5, n)
        assert breaks.segment_starts(values) == best_cut(values, 12)
        assert breaks.segment_starts(draw.normal(0, 1, n), 8)[0] == 0
    assert breaks.segment_starts(5e6 + 0.1 * np.arange(300)) == breaks.segment_starts(np.full(50, 7.0)) == [0]
    assert breaks.segment_starts(np.append(np.zeros(12), np.ones(11) * 99)) == [0]


def test_segments_cover_every_series(spark, sf001):
    rows = jobs.series_breaks(spark, sf001).collect()
    assert rows and all(r.first_month <= r.last_month and r.value_count > 0 for r in rows)
