"""Deliveries of statistics files: odd file names, workers without the package, value
histories and differences between versions, on records made up for the tests."""

from __future__ import annotations

import os
import subprocess
import sys
from decimal import Decimal

from lendmart.operators.versions import changed_figures, changed_rows
from lendmart.plans.loading import (OBSERVATION_KEY, labour_force_vintages, load_statistics_files,
                                    merge_labour_force_releases, values_known_at)
from lendmart.sources.sinks import Warehouse
from tests.test_releases import record, write


def test_history_replays_every_release(spark, scratch):
    folder, wh = f"{scratch}/vintage-files", Warehouse(spark, f"{scratch}/vintage-warehouse")
    write(folder, "labour_force_2026_04.csv", record("p1", "6.1"), record("p2", "2"), record("p3", "n/a"), record("p2", "3.0"))
    write(folder, "labour_force_2026_05.csv", record("p1", "6.3"), record("p2", "3"), record("p4", "4", region=""))
    write(folder, "labour_force_2026_06.csv", record("p1", "6.3"), record("p3", "5"))
    loaded = spark.createDataFrame([(s, "M1", "3", "1599", "20", "AUS", "M", p, v) for s, p, v in
                                    [("a", "p1", "6"), ("b", "p1", "6.10"), ("a", "p9", None)]],
                                   ", ".join(f"{c} string" for c in ("structure_id", *OBSERVATION_KEY, "obs_value")))
    history = labour_force_vintages(spark, loaded, folder, wh)
    d = Decimal
    assert {(r.time_period, r.obs_value, r.known_from, r.known_to) for r in history.collect()} == {
        ("p1", d("6.1"), None, "2026-05"), ("p1", d("6.3"), "2026-05", None), ("p2", d(3), "2026-04", None),
        ("p3", None, "2026-04", "2026-06"), ("p3", d(5), "2026-06", None), ("p9", None, None, None)}
    for last, month in ((0, None), (1, "2026-04"), (2, "2026-05"), (3, "2026-06")):
        part = f"{scratch}/vintages-{last}"
        write(part, "labour_force_notes.csv")
        for name in sorted(os.listdir(folder))[:last]:
            os.link(f"{folder}/{name}", f"{part}/{name}")
        merged = merge_labour_force_releases(spark, loaded, part, wh).drop("source_file")
        assert {tuple(r) for r in values_known_at(history, month).collect()} == {tuple(r) for r in merged.collect()}
    assert [r.file_name for r in wh.table("raw", "labour_force_quarantined").collect()] == ["labour_force_2026_05.csv"]


def test_changed_rows_are_named_with_their_copies(spark):
    old = [("a", 1), ("a", 1), ("b", None), (None, 2), ("c", 3)] + [(f"same{k}", k) for k in range(300)]
    new = [("a", 1), ("b", 0), (None, 2), ("c", 3), ("c", 3), (None, None), (None, None)] + [(f"same{k}", k) for k in range(300)]
    frames = [spark.createDataFrame(rows, "name string, n int").repartition(3) for rows in (old, new)]
    expected = {("a", 1, 2, 1), ("b", None, 1, 0), ("b", 0, 0, 1), ("c", 3, 1, 2), (None, None, 0, 2)}
    for buckets in (1, 16, 4096):
        assert {tuple(r) for r in changed_rows(*frames, buckets).collect()} == expected
    assert changed_rows(frames[0], frames[0]).count() == 0
    assert changed_rows(frames[0].limit(0), frames[0]).agg({"new_copies": "sum"}).first()[0] == len(old)


def test_changed_figures(spark):
    schema = "month string, a double, b long"
    old = spark.createDataFrame([("1", 5.1, 1), (None, 2.0, 2), ("2", 1.0, None), ("3", 7.0, 7)], schema)
    new = spark.createDataFrame([("1", None, 1), (None, 2.0 + 1e-12, 3), ("2", 1.0, None)], schema)
    assert {tuple(r) for r in changed_figures(old, new, "month", ["a", "b"]).collect()} == {
        ("1", "a", 5.1, None), (None, "b", 2.0, 3.0), ("3", "a", 7.0, None), ("3", "b", 7.0, None)}
