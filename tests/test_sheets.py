"""Report-sheet cleaning on small grids built here, and order checks on the real grid."""

from __future__ import annotations

import datetime as dt

import pytest

from lendmart.operators import sheets
from lendmart.sources.tables import SHEET_GRID_SCHEMA, read_sheet_rows


def cell(text, num=False):
    return {"text": text, "is_number": num}


def grid(spark, rows):
    return spark.createDataFrame([(s, i, c) for s, i, c in rows], SHEET_GRID_SCHEMA)


def _sheet(source, header_at, header_cells, data, label=" SERIES ID "):
    rows = [(source, i, [cell(f"meta {i}")]) for i in range(header_at)]
    rows.append((source, header_at, [cell(label) if label is not None else None] + header_cells))
    rows += [(source, header_at + 1 + k, cells) for k, cells in enumerate(data)]
    return rows


def test_header_row_label_and_default(spark):
    rows = _sheet("a", 3, [cell("X")], [[cell("41641", True)]])
    rows += [("a", 7, [cell("series id")])]
    rows += _sheet("b", 10, [cell("X")], [], label=None)
    got = {r["source"]: r["header_row_idx"] for r in sheets.header_rows(grid(spark, rows)).collect()}
    assert got == {"a": 3, "b": 10}


def test_missing_header_fails_naming_source(spark):
    g = grid(spark, [("short.xlsx", 0, [cell("Title")])])
    with pytest.raises(Exception, match="short.xlsx"):
        sheets.header_rows(g).collect()


def test_column_names(spark):
    rows = _sheet("a", 1, [cell(" FXRUSD "), cell(""), cell("None"), cell("nan"), None, cell("FXRUSD")],
                  [[cell("41641", True)]])
    got = [r["column_name"] for r in sheets.column_names(grid(spark, rows)).orderBy("position").collect()]
    assert got == ["rate_date", "FXRUSD", "col_2", "col_3", "col_4", "col_5", "FXRUSD_2"]


def test_dates(spark):
    data = [[cell("41641", True)], [cell("41642.75", True)], [cell("2/1/2014")], [cell("02-Jan-2014")],
            [cell("41641")], [cell("31/02/2014")], [cell("Source")], [None], [], [cell("0", True)],
            [cell(" 2014-01-05 ")], [cell("5 JAN 2014")], [cell("2014-01-06 10:30:00")]]
    rows = _sheet("a", 0, [cell("X")], data)
    got = [r["rate_date"] for r in sheets.sheet_dates(grid(spark, rows)).orderBy("row_idx").collect()]
    d = dt.date
    assert got == [d(2014, 1, 2), d(2014, 1, 3), d(2014, 1, 2), d(2014, 1, 2), None, None, None, None, None,
                   None, d(2014, 1, 5), d(2014, 1, 5), d(2014, 1, 6)]


def test_clean_coerces_and_drops_empty_columns(spark):
    rows = _sheet("a", 0, [cell("USD"), cell("CLOSEDCOL"), cell("EMPTY")],
                  [[cell("41641", True), cell("0.89", True), cell("CLOSED")],
                   [cell("41642", True), cell("CLOSED"), cell("CLOSED")],
                   [cell("note")],
                   [cell("41643", True)]])
    clean = sheets.clean_sheets(grid(spark, rows))
    assert clean.columns == ["rate_date", "USD"]
    assert [tuple(r) for r in clean.collect()] == [("2014-01-02", 0.89), ("2014-01-03", None), ("2014-01-04", None)]


def test_clean_table_sorted_and_typed(spark, sf01):
    clean = sheets.clean_sheets(read_sheet_rows(spark, sf01))
    dates = [r["rate_date"] for r in clean.select("rate_date").collect()]
    assert dates == sorted(dates) and len(dates) > 1000
    assert clean.columns[0] == "rate_date" and clean.columns[1] == "RX_USD" and clean.columns[-1] == "col_24"
    assert all(t == "double" for _, t in clean.dtypes[1:])


def test_typed_rates_round_half_up(spark):
    from lendmart.sources.tables import RATE_SERIES

    rows = _sheet("a", 0, [cell("RX_USD"), cell("RX_NONE")], [[cell("41641", True), cell("0.12345650", True),
                                                                 cell("7", True)]])
    smap = spark.createDataFrame([("RX_USD", "aud_to_usd", "d"), ("RX_JPY", "aud_to_jpy", "d")],
                                 "series_id string, column_name string, description string")
    typed = sheets.typed_rates(grid(spark, rows), smap, list(RATE_SERIES))
    r = typed.first()
    assert str(r["aud_to_usd"]) == "0.123457" and r["aud_to_jpy"] is None
    assert typed.columns == ["rate_date"] + list(RATE_SERIES)
    assert dict(typed.dtypes)["aud_to_usd"] == "decimal(18,6)"


def _py_clean(grid_rows):
    """The cleaning rules in plain Python: header row, names, dates, plain numbers,
    dropping columns without any value, sorting by date."""
    import re
    from datetime import date, datetime, timedelta

    by_source = {}
    for source, row_idx, cells in grid_rows:
        by_source.setdefault(source, {})[row_idx] = cells or []

    def text(c):
        return None if c is None else c["text"]

    def strip(t):
        return None if t is None else re.sub(r"^\s+|\s+$", "", t)

    forms = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
             (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
             (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"), (r"\d{1,2} [A-Za-z]{3} \d{4}", "%d %b %Y")]

    def to_date(c):
        if c is None or c["text"] is None:
            return None
        if c["is_number"]:
            n = float(c["text"])
            return date(1899, 12, 30) + timedelta(days=int(n // 1)) if 1 <= n <= 2958465 else None
        t = strip(c["text"])
        for rx, fmt in forms:
            if re.fullmatch(rx, t):
                try:
                    return datetime.strptime(t, fmt).date()
                except ValueError:
                    pass
        return None

    def number(c):
        t = strip(text(c))
        return float(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None

    out, seen_names = [], {}
    for source, rows in by_source.items():
        hits = [i for i, cells in rows.items() if cells and strip(text(cells[0])) is not None
                and strip(text(cells[0])).lower() == "series id"]
        header = min(hits) if hits else 10
        width = max(len(c) for c in rows.values())
        hcells = rows.get(header, [])
        names = []
        for p in range(width):
            t = strip(text(hcells[p])) if p < len(hcells) else None
            base = "rate_date" if p == 0 else (f"col_{p}" if t in (None, "", "nan", "None") else t)
            name, k = base, 2
            while name in names:
                name, k = f"{base}_{k}", k + 1
            names.append(name)
        for i, cells in rows.items():
            if i <= header:
                continue
            d = to_date(cells[0] if cells else None)
            if d is None:
                continue
            vals = {names[p]: number(cells[p]) for p in range(1, len(cells))}
            for p, n in enumerate(names[1:], start=1):
                seen_names.setdefault(n, p)
                seen_names[n] = min(seen_names[n], p)
            out.append((d, vals))
    kept = sorted({n for _, v in out for n, x in v.items() if x is not None}, key=lambda n: (seen_names[n], n))
    rows = [(d.isoformat(),) + tuple(v.get(n) for n in kept) for d, v in out]
    return ["rate_date"] + kept, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_matches_python_rules(spark, folder):
    import os

    from tests.conftest import data_root

    g = read_sheet_rows(spark, os.path.join(data_root(), folder))
    rows = [(r["source"], r["row_idx"], [None if c is None else c.asDict() for c in r["cells"]]) for r in g.collect()]
    columns, expected = _py_clean(rows)
    clean = sheets.clean_sheets(g)
    assert clean.columns == columns
    got = sorted((tuple(r) for r in clean.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got == expected
