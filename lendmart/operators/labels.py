"""Pairs of labels that are spelt almost alike, found without comparing all pairs.

An edit (a letter added, dropped or changed) touches two of a label's letter pairs at most. So
two labels within k edits each miss at most 2k of their own letter pairs in the other, and if
each sorts its pairs in one common order, they share one among the first 2k + 1. Only labels that
meet there are compared. Rare pairs come first in that order, which keeps the meetings few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS_AN_EDIT = 4


def plain_label(label: Column) -> Column:
    """A label in lower case, with single spaces between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(label), r"\s+", " "))


def allowed_edits(plain: Column, most_edits: int) -> Column:
    """One edit for every four characters, ``most_edits`` at most."""
    return F.least(F.floor(F.length(plain) / LETTERS_AN_EDIT), F.lit(most_edits)).cast("int")


def _letter_pairs(labels: DataFrame) -> DataFrame:
    """(side, plain, pair, nth): a row for each two neighbouring characters, the ends included; nth
    tells equal pairs of a label apart."""
    padded = F.concat(F.lit("\x00"), "plain", F.lit("\x00"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("plain") + 1), lambda at: F.substring(padded, at, F.lit(2)))
    nth = lambda pair, at: F.size(F.filter(F.slice("pairs", F.lit(1), at + 1), lambda other: other == pair))
    numbered = F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), nth(pair, at).alias("nth")))
    return labels.withColumn("pairs", pairs).select("side", "plain", F.explode(numbered).alias("p")).select("side", "plain", "p.*")


def match_labels(left: DataFrame, right: DataFrame, most_edits: int = 3) -> DataFrame:
    """(left_label, right_label, edits): every label of ``left``'s first column with every one of
    ``right``'s that it could be a spelling of. Case and white space don't count as edits. Allowed
    are ``most_edits``, and no more than one for every four characters of the shorter label.

    Each different label counts once however many rows have it. NULL and blank labels match
    nothing."""
    spelt = None
    for side, labels in enumerate((left, right)):
        label = F.col(f"`{labels.columns[0]}`").cast("string")
        found = labels.select(F.lit(side).alias("side"), label.alias("label"), plain_label(label).alias("plain")).where("plain <> ''").distinct()
        spelt = found if spelt is None else spelt.unionByName(found)
    pairs = _letter_pairs(spelt.select("side", "plain").distinct())
    ranked = pairs.join(pairs.groupBy("pair", "nth").agg(F.count("*").alias("n")), ["pair", "nth"]).groupBy("side", "plain").agg(
        F.sort_array(F.collect_list(F.struct("n", "pair", "nth"))).alias("pairs"))
    first = ranked.select("side", "plain", F.explode(F.slice("pairs", F.lit(1), 2 * allowed_edits(F.col("plain"), most_edits) + 1)).alias("p"))
    a, b = (first.where(F.col("side") == side).select(F.col("plain").alias(name), "p") for side, name in enumerate(("a", "b")))
    edits = F.levenshtein("a", "b")
    shorter = F.when(F.length("a") < F.length("b"), F.col("a")).otherwise(F.col("b"))
    close = a.join(b, "p").where(F.abs(F.length("a") - F.length("b")) <= most_edits).select("a", "b").distinct().where(
        edits <= allowed_edits(shorter, most_edits)).select("a", "b", edits.alias("edits"))
    lefts, rights = (spelt.where(F.col("side") == side).select(F.col("plain").alias(name), F.col("label").alias(label))
                     for side, name, label in ((0, "a", "left_label"), (1, "b", "right_label")))
    return close.join(lefts, "a").join(rights, "b").select("left_label", "right_label", "edits")
