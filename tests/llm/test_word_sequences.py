"""Operators that compare word or token sequences, against plain Python versions on small
tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark import cloudpickle
from tokenizers import Tokenizer

from lendmart.llm import alignment, importance, passages
from lendmart.llm.common import most_common

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Names that the operators use for columns of their own.
SCHEMA = "doc_id long, text string, anchor string, score string, id string, part string, _marks string, _row string, pair string"


def made_up_texts() -> dict[int, str | None]:
    """Texts of few words, so that runs recur, with copies, shared passages and odd ones."""
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choice(["run", "Low", "sea.", "naïve", "is", "42", "ΑΣ"]) + draw.choice("abcdefgh") for _ in range(n))
    shared = text(40)
    texts = [None, "", " \n\t ", "One.", "same " * 300, "same " * 200 + "end", "  two  spaces here \r\n", "a▁b", "<s> <|endoftext|> x "]
    texts += [f"{text(k)} {shared} {text(9)}" for k in range(8)] + [shared] * 3 + [text(60) for _ in range(12)]
    return dict(enumerate(texts + [texts[-1] + " and more"]))


TEXTS = made_up_texts()
ROWS = [(k, text, *"uvwxyz!") for k, text in TEXTS.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def earlier_passages_dropped(texts: dict, run: int) -> dict:
    words = {k: re.findall("[^\x20\x09-\x0D]+", text or "") for k, text in texts.items()}
    first, kept = {}, {}
    for k, ws in sorted(words.items()):
        for i in range(len(ws) - run + 1):
            first.setdefault(tuple(ws[i:i + run]), k)
    for k, ws in words.items():
        gone = {j for i in range(len(ws) - run + 1) if first[tuple(ws[i:i + run])] < k for j in range(i, i + run)}
        kept[k] = (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    return kept


@pytest.mark.parametrize("run, most_pieces", [(13, 1000), (13, 2), (5, 1000), (3, 4)])
def test_earlier_passages_go(docs, run, most_pieces):
    rows = passages.drop_earlier_passages(docs, run, most_pieces=most_pieces).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == earlier_passages_dropped(TEXTS, run)
    assert all((r.anchor, r.id, r.pair) == ("u", "w", "!") for r in rows)


def test_passages_of_repeated_and_unnamed_documents(spark, none):
    passage = " ".join(map(str, range(20)))
    table = spark.createDataFrame([(1, passage), (1, passage), (1, "own words"), (None, passage), (2, passage + " end")], "doc_id long, text string")
    kept = sorted((str(r.doc_id), r.n_removed, r.text) for r in passages.drop_earlier_passages(table).collect())
    assert kept == [("1", 0, passage), ("1", 0, passage), ("1", 0, "own words"), ("2", 20, "end"), ("None", 0, passage)]
    assert passages.drop_earlier_passages(none).collect() == []


def test_automaton_finds_longest_matches_and_first_holders():
    draw = random.Random(3)
    for _ in range(200):
        added = [[draw.choice("ab") for _ in range(draw.randint(1, 9))] for _ in range(4)]
        words = [draw.choice("ab") for _ in range(8)]
        automaton = passages.SuffixAutomaton()
        for k, one in enumerate(added):
            automaton.add(one, k)
        text = ["".join(one) for one in added]
        for i, (length, _) in enumerate(automaton.matches(words)):
            ending = ["".join(words[j:i + 1]) for j in range(i + 2)]
            assert length == max(len(x) for x in ending if any(x in t for t in text))
        holders = [next((k for k, t in enumerate(text) if "".join(words[i:i + 3]) in t), None) for i in range(6)]
        assert automaton.first_holders(words, 3) == holders


def ranked(texts: dict, target: list, percent: int, min_words: int) -> dict:
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    bucket = lambda text: [zlib.crc32(" ".join(ws[i:i + n]).encode()) % 10_000 for ws in [words(text)] for n in (1, 2, 3) for i in range(len(ws) - n + 1)]
    held = {k: bucket(text) for k, text in texts.items()}
    s, t = Counter(b for bs in held.values() for b in bs), Counter(b for text in target for b in bucket(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    noise = lambda k: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32)))
    weights = {k: sum(map(gain, bs)) for k, bs in held.items()}
    order = sorted((-weights[k] - noise(k), k) for k, text in texts.items() if len(words(text)) >= min_words)
    ranks = {k: place + 1 for place, (_, k) in enumerate(order[:percent * len(order) // 100])}
    return {k: (len(held[k]), weights[k], weights[k] + noise(k), ranks.get(k)) for k in texts}


@pytest.mark.parametrize("percent, min_words", [(5, 20), (50, 1), (100, 20)])
def test_importance_ranks(spark, docs, none, percent, min_words):
    target = [None, "", TEXTS[10], TEXTS[12]]
    found = importance.rank_by_importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == ranked(TEXTS, target, percent, min_words)
    assert all((r.anchor, r.part, r["_marks"]) == ("u", "x", "y") for r in found)
    assert importance.rank_by_importance(none, docs).collect() == []


def test_checksums_and_hashes():
    texts = [b"", b"a", b"word", b"x" * 1000]
    crc = lambda xs: np.array([zlib.crc32(x) for x in xs], np.uint32)
    for second in texts:
        moved = importance._moved(importance._zeros_after(len(second)), crc(texts)) ^ crc([second])
        assert moved.tolist() == crc([x + second for x in texts]).tolist()
    keys = np.array([0, 1, 2 ** 63 + 5, 77, 1, 77], np.uint64)
    assert importance.xxhash64(keys).tolist() == [xxhash.xxh64_intdigest(int(k).to_bytes(8, "little")) for k in keys]
    slots, held = importance.intern(keys)
    assert len(set(slots.tolist())) == 4 and keys[held[slots]].tolist() == keys.tolist()


def aligned(texts: dict) -> dict:
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    known = alignment.Tokenizers(open(RANKS, "rb").read(), open(PIECES, "rb").read()).bytes
    links, found = {}, {}
    for k, text in texts.items():
        ids = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        spelt = [[table[i].as_py() for i in side] for side, table in zip(ids, known)]
        if any(b"".join(side) != f" {text}".encode() for side in spelt):
            ids = spelt = [[], []]
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelt]
        token = lambda side, end: next(i for i, e in zip(ids[side], ends[side]) if e >= end)
        links[k] = [(token(0, end), token(1, end)) for end in sorted({*ends[0], *ends[1]})]
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        part = lambda side, a, b: ",".join(str(i) for i, e in zip(ids[side], ends[side]) if a < e <= b)
        groups = ";".join(f"{part(0, a, b)}|{part(1, a, b)}" for a, b in zip(cuts, cuts[1:]))
        found[k] = [len(ids[0]), len(ids[1]), len(cuts) - 1, len(links[k]), hashlib.sha256(groups.encode()).hexdigest() if groups else ""]
    counts, best = Counter(pair for pairs in links.values() for pair in set(pairs)), {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return {k: (*found[k], sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs)) for k, pairs in links.items()}


@pytest.mark.parametrize("common_pairs", [1_000_000, 10, 0])
def test_tokens_align(docs, none, common_pairs):
    found = alignment.align_tokenizers(docs, RANKS, PIECES, common_pairs=common_pairs).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found} == aligned(TEXTS)
    assert all((r.anchor, r.part, r.pair) == ("u", "x", "!") for r in found)
    assert alignment.align_tokenizers(none, RANKS, PIECES).collect() == []


def test_most_common_keeps_its_limit(spark):
    counts = spark.range(1000).selectExpr("id", "IF(id < 3, 10000000000, 5 + id % 7) AS n")
    assert sorted(r.id for r in most_common(counts, 5).collect()) == [0, 1, 2]
    assert most_common(counts, 2).count() == 0 and most_common(counts, 1000).count() == 1000


def test_workers_need_no_copy_of_the_package(tmp_path):
    with open(tmp_path / "jobs", "wb") as file:
        cloudpickle.dump([importance._count(10), passages._cut("id", "text", 3)], file)
    code = ("import pickle, importlib.util; import pyarrow as pa; assert importlib.util.find_spec('lendmart') is None; "
            "batch = pa.table({'id': [1], 'text': ['a b c d']}).to_batches(); "
            "print(*(sum(b.num_rows for b in job(iter(batch))) > 0 for job in pickle.load(open('jobs', 'rb'))))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == "True True", done.stderr
