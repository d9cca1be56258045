"""Labels spelt almost alike, against a comparison of all pairs."""

from __future__ import annotations

import random

from lendmart.operators.labels import match_labels


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_pair_is_lost(spark):
    rng = random.Random(5)
    names = ["Retail Trade", "Mining", "Wholesale Trade", "Construction", "aaaaaaaaaaaa", "Arts and Recreation", "Gas", "It", "abababab"]

    def misspelt(name: str) -> str:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "a", "e", " "]) + name[at + rng.randrange(2):]
        return name

    left, right = ([misspelt(rng.choice(names)) for _ in range(150)] + [None, "", "  "] for _ in range(2))
    found = match_labels(spark.createDataFrame([(x,) for x in left], "label string"), spark.createDataFrame([(x,) for x in right], "label string"))
    plain = lambda x: " ".join((x or "").lower().split())
    expected = {(a, b, _edits(plain(a), plain(b))) for a in left for b in right if plain(a) and plain(b)
                and _edits(plain(a), plain(b)) <= min(3, min(len(plain(a)), len(plain(b))) // 4)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and len({e for *_, e in expected}) == 4
