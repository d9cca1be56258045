"""Quality filtering by rules whose votes are weighed, all in DataFrame functions.

A text need not pass every rule. Each rule votes good or junk, or abstains;
expectation-maximisation over all documents' votes estimates how far each vote can be
trusted; and a text is kept if it is more likely good than not. Two conditions are fixed:
a text of very few words, or one that mostly repeats itself, isn't kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.storage import stored
from lendmart.llm.weak_labels import ABSTAIN, GOOD, JUNK, fit_votes

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
# A word of letters with one mark at most after it, and a sentence's end.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])(\p{L}+)[.,?:;]?(?![^\x20\x09-\x0D])"
SENTENCE_END = r"[.?](?![^\x20\x09-\x0D])"
WINDOW = 8
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_lines",
            "n_capitals", "n_exclamations", "n_plain_words", "n_short_words", "n_sentences")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, and only where it is needed."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` has a hash for
    each word that starts one."""
    def repeated(ranked: Column) -> Column:
        same = lambda x, other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
        return F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1)))

    def words(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = _let(ranked, lambda r: F.sort_array(F.transform(repeated(r), lambda x: x["at"])))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(starts, words)).otherwise(0)


def _removed(text: str, pattern: str) -> Column:
    """How many characters of the text match."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text and with FEATURES, each a long; a null text counts as empty."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col and c not in FEATURES]
    split = docs.select(*rest, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        "*", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.transform(F.regexp_extract_all("_text", F.lit(PLAIN_WORD), F.lit(1)), F.length).alias("_plain"))
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    hashed = hashed.withColumn("_windows", F.transform(
        starts, lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))))
    values = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _removed("_text", SYMBOLS), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered(F.col("_windows")), "n_distinct": F.size(F.array_distinct("_hashes")), "n_lines": F.size("_lines"),
        "n_capitals": _removed("_text", r"\p{Lu}+"), "n_exclamations": _removed("_text", "!+"),
        "n_plain_words": F.size("_plain"), "n_short_words": F.size(F.filter("_plain", lambda length: length <= 3)),
        "n_sentences": _removed("_text", SENTENCE_END)}
    return hashed.select(*rest, *(values[name].cast("long").alias(name) for name in FEATURES))


def rule_votes() -> dict[str, Column]:
    """The rules. Each looks at one property only and abstains when that says little, so they can
    contradict each other: a text full of symbols may still have sentences. The first seven look
    for signs of junk, two for signs of writing, and the last two for either."""
    words, chars, lines = (F.nullif(F.col(c), F.lit(0)) for c in ("n_words", "word_chars", "n_lines"))
    per_word = lambda name: F.col(name) / words
    junk = {
        "symbols": per_word("n_symbols") >= 0.15, "capitals": F.col("n_capitals") / chars >= 0.3,
        "exclamations": per_word("n_exclamations") >= 0.3, "repetition": per_word("n_repeat_words") >= 0.3,
        "repeated_lines": F.col("n_dup_lines") / lines >= 0.4, "word_length": ~per_word("word_chars").between(2, 15),
        "short_lines": words / lines < 10}
    good = {"sentences": per_word("n_sentences").between(0.03, 0.25), "many_words": per_word("n_distinct") >= 0.4}
    either = {"plain_words": ("n_plain_words", 0.6, 0.8), "short_words": ("n_short_words", 0.1, 0.2)}
    return {
        **{name: F.when(found, JUNK).otherwise(ABSTAIN) for name, found in junk.items()},
        **{name: F.when(found, GOOD).otherwise(ABSTAIN) for name, found in good.items()},
        **{name: F.when(per_word(count) < low, JUNK).when(per_word(count) >= high, GOOD).otherwise(ABSTAIN)
           for name, (count, low, high) in either.items()}}


def rate_quality(docs: DataFrame, text_col: str = "text", min_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``docs`` without its text and with FEATURES, base_failed, quality (the probability
    that the text is good) and kept.

    ``base_failed``: fewer than ``min_words`` words, or over ``most_repeated`` percent of
    them repeated. Null and empty texts fail. Rows with equal texts get equal results, and
    existing columns of the added names are replaced."""
    docs = docs.drop("base_failed", "quality", "kept")
    rated = stored(text_features(docs, text_col), "text-features")
    votes = rule_votes()
    patterns = rated.groupBy(*(v.alias(name) for name, v in votes.items())).count().collect()
    model = fit_votes([(tuple(row[:-1]), row[-1]) for row in patterns], len(votes))
    score = reduce(add, (F.when(vote == JUNK, w[JUNK]).when(vote == GOOD, w[GOOD]).otherwise(0.0)
                         for vote, w in zip(votes.values(), model.weights)), F.lit(model.prior))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    quality = 1 / (1 + F.exp(-score))
    return rated.select("*", failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= 0.5)).alias("kept"))
