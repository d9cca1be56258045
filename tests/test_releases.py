"""Merging monthly labour force files into loaded observations, on records made up for the
tests."""

from __future__ import annotations

import os
from decimal import Decimal

from lendmart.plans.loading import OBSERVATION_KEY, merge_labour_force_releases
from lendmart.sources.sinks import Warehouse

HEADER = "STRUCTURE_ID,MEASURE,Measure,SEX,AGE,TSEST,REGION,FREQ,TIME_PERIOD,OBS_VALUE,OBS_COMMENT"


def record(period: str, value: str, region: str = "AUS", comment: str = "") -> str:
    return f"x,M1,Rate,3,1599,20,{region},M,{period},{value},{comment}"


def write(folder: str, name: str, *records: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join([HEADER, *records]))


def test_newest_record_of_each_observation_wins(spark, scratch):
    folder = f"{scratch}/releases"
    write(folder, "labour_force_2026_04.csv", record("2026-01", "1"), record("2026-02", "2"), record("2026-06", "6"))
    write(folder, "labour_force_2026_05.csv", record("2026-01", "11"), record("2026-01", " 12 "), record("2026-03", "n/a"),
          "x,M1,Rate,3,1599,20,AUS,M,2026-04",  # ends before its value
          record("2026-04", "9", region=""), record("2026-05", "", comment='"a, ""b""\nc"'), "x,M1,Rate,3,1599,20,AUS,M,2026-07,7")
    write(folder, "labour_force_notes.csv", record("2026-04", "99"))
    write(folder, "business_turnover_2026_05.csv", record("2026-04", "98"))
    loaded = [("a", "2026-03", "30"), ("a", "2026-04", "40"), ("b", "2026-04", "41"), ("a", "2026-05", "50"), ("a", "2026-05 ", "51")]
    loaded = spark.createDataFrame([(s, "M1", "3", "1599", "20", "AUS", "M", p, v) for s, p, v in loaded],
                                   ", ".join(f"{c} string" for c in ("structure_id", *OBSERVATION_KEY, "obs_value")))
    april, may = "labour_force_2026_04.csv", "labour_force_2026_05.csv"
    expected = {"2026-01": (12, may), "2026-02": (2, april), "2026-03": (None, may), "2026-04": (41, None),
                "2026-05": (None, may), "2026-05 ": (51, None), "2026-06": (6, april), "2026-07": (7, may)}
    wh = Warehouse(spark, f"{scratch}/release-warehouse")
    for _ in range(2):
        rows = merge_labour_force_releases(spark, loaded, folder, wh).collect()
        assert len(rows) == len(expected)
        assert {r.time_period: (r.obs_value, r.source_file) for r in rows} == {
            p: (None if v is None else Decimal(v), f) for p, (v, f) in expected.items()}
        set_aside = wh.table("raw", "labour_force_quarantined").collect()
        assert sorted((r.file_name, r.record_no) for r in set_aside) == [(may, 4), (may, 5)]
