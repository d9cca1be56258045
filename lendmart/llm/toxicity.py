"""Toxicity scores that see through disguised spelling.

A writer's text is taken to have gone through a noisy channel that swaps letters for
look-alikes (``1d10t``), spaces them out (``s c u m``) or repeats them (``stuuupid``). Each
suspicious word is a lattice of the letters that may have been meant, and the path that a
character model finds most likely restores it (Viterbi decoding). The character model
counts three-letter sequences of the whole corpus. Where a word may just as well be spelt
plainly (``good``, ``+rash``, ``idiot!``), both readings count. A linear model, trained on
labelled texts, scores the restored words, their beginnings, and beginnings that several
words of a text share: in some languages an insult shows in many forms of one stem.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.batches import slices, with_columns
from lendmart.llm.linear import fit_logistic, sigmoid
from lendmart.llm.storage import stored

LABELLED_DOCS = 40_000
HASH_RANGE = 1 << 40
N_TERMS = 400
LEAST_TEXTS = 3
# What a look-alike may stand for.
MEANT = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
         "+": "t", "|": "il", "*": "aeiou", "€": "e", "(": "c"}
SEPARATORS = ".-_ ,~'"
# How likely a letter is doubled by way of disguise, as a logarithm.
DOUBLED = float(np.log(0.01))
# So many look-alikes at each end of a word may be letters of it.
END_LETTERS = 4
# A worker remembers the terms of so many words.
REMEMBERED = 50_000
# Characters of the model: 0 is no letter, then a-z, then Latin letters with marks, then others.
N_CHARS = 61
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$") + "¡¿«»“”„…"
_LOOKALIKE = re.compile(r"[^\W\d_].*[0-9@$!+|*€(]|[0-9@$!+|*€(].*[^\W\d_]")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_SEPARATED = re.compile(r"(?:\w[.\-_~]){3,}\w")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_MARKS = "".join(c for c in MEANT if not c.isdigit())
_END_MARK = re.compile(f"^[{re.escape(_EDGES)}]*[{re.escape(_MARKS)}]|[{re.escape(_MARKS)}][{re.escape(_EDGES)}]*$")
# Every word that may have more readings than the plain one has one of these.
_ODD = re.compile(rf"([^\W\d_])\1|[0-9{re.escape(_MARKS)}]|\w[.\-_~]\w")
_SPACED = re.compile(rf"(?<!\S)[{re.escape(_EDGES)}]*(?:\S ){{3,}}\S[{re.escape(_EDGES)}]*(?!\S)")


def char_numbers(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return _TABLE[np.minimum(codes, len(_TABLE) - 1)]


def _char_table() -> np.ndarray:
    table = np.zeros(0x250, np.int32)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else code - 0xDF + 27 if 0xDF <= code <= 0xFF else N_CHARS - 1
    return table


_TABLE = _char_table()


def _count_trigrams(batches):
    total = np.zeros(N_CHARS**3, np.int64)
    for batch in slices(batches):
        chars = char_numbers(" ".join(x or "" for x in batch.column(0).to_pylist()))
        if len(chars) > 2:
            total += np.bincount((chars[:-2] * N_CHARS + chars[1:-1]) * N_CHARS + chars[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["trigram", "n"])


def char_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a character after two others, from all texts. What reaches the
    driver is a count for each of N_CHARS ** 3 sequences at most."""
    rows = docs.select(text_col).mapInArrow(_count_trigrams, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(N_CHARS**3)
    counts[found["trigram"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape([N_CHARS] * 3) + 0.1
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


@lru_cache(10_000)
def _numbers(piece: str) -> tuple[int, ...]:
    return tuple(char_numbers(piece).tolist()) if piece else ()


def lattice(written: str, undouble: bool = False, split: bool = False) -> list[list[tuple[str, float]]]:
    """For each character or run of one letter, what may have been meant, and the logarithm
    of how likely it is then written so. With ``undouble`` a double letter may stand for one;
    with ``split`` a space may part two words."""
    steps = []
    for run in re.finditer(r"(.)\1*", written, re.DOTALL):
        char, n = run[1], len(run[0])
        if char in MEANT:
            steps += [[(c, 0.0) for c in MEANT[char]]] * n
        elif char in SEPARATORS:
            steps.append([("", 0.0), (" ", 0.0)] if split and char == " " else [("", 0.0)])
        elif n >= 3:
            steps.append([(char, 0.0), (2 * char, 0.0)])
        elif n == 2 and undouble:
            steps.append([(char, DOUBLED), (2 * char, 0.0)])
        else:
            steps += [[(char, 0.0)]] * n
    return steps


def decode(written: str, model: np.ndarray, undouble: bool = False, split: bool = False) -> str:
    """The most likely reading of a word, or with ``split`` of a run of words."""
    # A path is its last piece and the path before, so long runs take linear time.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for step in lattice(written, undouble, split):
        ends: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in best.items():
            for meant, likely in step:
                x, y, total = a, b, score + likely
                for c in _numbers(meant):
                    total += model.item(x, y, c)
                    x, y = y, c
                if (x, y) not in ends or total > ends[x, y][0]:
                    ends[x, y] = (total, (path, meant) if meant else path)
        best = ends
    path = max(((score + model.item(a, b, 0), path) for (a, b), (score, path) in best.items()), key=lambda end: end[0])[1]
    pieces = []
    while path:
        path, meant = path
        pieces.append(meant)
    return "".join(reversed(pieces))


def _disguised(bare: str) -> bool:
    return bool(_SEPARATED.fullmatch(bare) or _REPEATED.search(bare) or _LOOKALIKE.search(bare))


def restore(word: str, model: np.ndarray) -> str:
    """A word in lower case, without marks at its ends, and decoded if it looks disguised."""
    bare = word.lower().strip(_EDGES)
    return decode(bare, model) if _disguised(bare) else bare


def _with_end_marks(word: str) -> list[str]:
    """A word without the marks at its ends, and with those that may be letters of it."""
    bare = word.strip(_EDGES + _MARKS)
    if not bare:
        return []
    start = word.index(bare)
    before = re.search(f"[{re.escape(_MARKS)}]*$", word[:start])[0]
    after = re.match(f"[{re.escape(_MARKS)}]*", word[start + len(bare):])[0]
    # Nobody means three equal letters in a row.
    before, after = (re.sub(r"(.)\1{2,}", r"\1\1", marks) for marks in (before, after))
    return [before[len(before) - k:] + bare + after[:n] for k in range(min(len(before), END_LETTERS) + 1)
            for n in range(min(len(after), END_LETTERS) + 1)]


def readings(word: str, model: np.ndarray, worth_undoubling: Callable[[str], bool] = lambda form: True) -> tuple[str, ...]:
    """What a written word may say, the plainest reading first. Double letters are taken as
    they stand where ``worth_undoubling`` is false."""
    word = word.lower()
    bare = word.strip(_EDGES)
    if not _ODD.search(word):
        return (bare,)
    forms = [bare, *(_with_end_marks(word) if _END_MARK.search(word) else ())]
    found = [decode(form, model) if _disguised(form) else form for form in dict.fromkeys(forms)]
    found += [decode(form, model, undouble=True) for form in dict.fromkeys(forms) if _DOUBLED.search(form) and worth_undoubling(form)]
    return tuple(dict.fromkeys(found))


def run_readings(run: str, model: np.ndarray) -> tuple[str, ...]:
    """What letters with spaces between them may say: one word, or several. The first and the
    last letter may also be words of their own that only stand beside the spaced one."""
    words = []
    for form in _with_end_marks(run.lower()):
        form = form.strip()
        for part in (form, form[2:], form[:-2], form[2:-2]):
            if part == form or len(part) > 6:  # four letters, as in any spaced word
                words += [decode(part, model), *decode(part, model, split=True).split()]
    return tuple(dict.fromkeys(r for word in dict.fromkeys(words) for r in readings(word, model)))


def _terms(word: str) -> list[str]:
    """What the scorer may know a restored word by: itself, or how it begins."""
    return [word, *[word[:n] + "…" for n in (4, 5, 6, 7) if len(word) > n]] if word else []


def word_terms(said: Iterable[str]) -> tuple[tuple[str, str], ...]:
    """The terms of a written word's readings, each with the first reading that has it."""
    return tuple({t: reading for reading in reversed(tuple(said)) for t in _terms(reading)}.items())


def text_terms(words: Iterable[tuple[tuple[str, str], ...]]) -> set[str]:
    """The terms of a text with these ``word_terms``. Those that two different words or more
    have count as terms of their own as well, with a plus sign."""
    counts = Counter(map(itemgetter(0), set().union(*words)))
    return counts.keys() | {t + "+" for t, n in counts.items() if n > 1}


def restored_words(text: str, model: np.ndarray) -> set[str]:
    """All that the words of a text may say."""
    return {said for w in text.split() for said in readings(w, model)} | {said for run in _SPACED.findall(text) for said in run_readings(run, model)}


def _text_terms(model):
    def run(batches):
        terms_of = lru_cache(REMEMBERED)(lambda word: word_terms(readings(word, model.value)))
        for batch in slices(batches):
            terms = []
            for text in batch.column(0).to_pylist():
                text = text or ""
                runs = [word_terms(run_readings(run, model.value)) for run in set(_SPACED.findall(text))]
                terms.append(sorted(text_terms([*map(terms_of, set(text.split())), *runs])))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(terms, pa.list_(pa.string()))], names=["label", "terms"])

    return run


def _count_terms(batches):
    for batch in slices(batches, 5000):
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for toxic, terms in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[bool(toxic)].update(terms)
        terms = list(counts[True])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[True][t] for t in terms], pa.int64()),
                                          pa.array([counts[False][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])


def _chosen_terms(batches, terms):
    number = {t: k for k, t in enumerate(terms)}
    for batch in batches:
        rows = [[number[t] for t in found if t in number] for found in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["label", "terms"])


def train(docs: DataFrame, labels: DataFrame, model, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          labelled_docs: int = LABELLED_DOCS, n_terms: int = N_TERMS) -> tuple[dict[str, float], float]:
    """The weights of the terms that tell toxic texts best, and the bias, from about
    ``labelled_docs`` of the labelled texts at most."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, labelled_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(HASH_RANGE)) < int(share * HASH_RANGE) + 1).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("_label"))
    # The sample has a fixed size, so it can go to every worker. Equal texts count once.
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "_label").dropDuplicates()
    sample = stored(texts.mapInArrow(_text_terms(model), "label int, terms array<string>"), "labelled-terms")
    toxic, total = (sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first())
    if not 0 < toxic < total:
        return {}, float(np.log((toxic + 0.5) / (total - toxic + 0.5)))
    counts = sample.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TEXTS)
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / (total - toxic))
    best = counts.orderBy(F.desc(F.col("toxic") * odds), "term").limit(n_terms)
    terms = [row.term for row in best.collect()]
    found = sample.mapInArrow(partial(_chosen_terms, terms=terms), "label int, terms array<int>").toArrow()
    rows = np.zeros((found.num_rows, len(terms)), np.float32)
    for k, numbers in enumerate(found["terms"].to_pylist()):
        rows[k, numbers] = 1
    weights = fit_logistic(rows, found["label"].to_numpy(), ridge=0.2)
    return dict(zip(terms, weights[:-1].tolist())), float(weights[-1])


def _single(word: str) -> str:
    """A word with one letter for each run of equal ones."""
    return re.sub(r"(.)\1+", r"\1", word)


def _scored(model, weights: dict[str, float], bias: float, text_col: str):
    def run(batches):
        known = {t.removesuffix("+") for t in weights}
        whole = {_single(t) for t in known if not t.endswith("…")}
        begun = {_single(t[:-1]) for t in known if t.endswith("…")}
        harmless: set[str] = set()
        telling: dict[str, tuple[tuple[str, str], ...]] = {}
        starts = {t[:4] for t in known}

        def may_tell(form: str) -> bool:
            """False when no reading with fewer double letters can have a term that counts."""
            single = _single(form)
            return not form.isalpha() or single in whole or any(single[:n] in begun for n in range(1, 8))

        def found_in(word: str, said: tuple[str, ...]) -> tuple[tuple[str, str], ...]:
            """The terms of a word that count."""
            found = tuple(pair for pair in word_terms(said) if pair[0] in known) if any(r[:4] in starts for r in said) else ()
            if found:
                telling[word] = found
            else:
                harmless.add(word)
            return found

        for batch in slices(batches):
            scores = []
            for text in batch.column(text_col).to_pylist():
                text = text or ""
                words = {telling.get(w) or found_in(w, readings(w, model.value, may_tell)) for w in set(text.split()) - harmless}
                words |= {telling.get(run) or found_in(run, run_readings(run, model.value)) for run in set(_SPACED.findall(text)) - harmless}
                scores.append(bias + sum(weights[t] for t in sorted(text_terms(words) & weights.keys())))
            if len(harmless) > 1_000_000:
                harmless.clear()
            yield with_columns(batch, toxicity=pa.array(sigmoid(np.array(scores, np.float64))))

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """``docs`` with toxicity, the probability that a text is toxic as ``labels`` (id, label
    0 or 1) marks it. Only texts enter a score.

    Null and empty texts have the score of a text without telling words. If labels are
    missing or all alike, every text has the share of toxic labels. An existing toxicity
    column is replaced."""
    docs = docs.drop("toxicity")
    model = docs.sparkSession.sparkContext.broadcast(char_model(docs, text_col))
    weights, bias = train(docs, labels, model, id_col, text_col, label_col, labelled_docs)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scored(model, weights, bias, text_col), f"{columns}, toxicity double")
