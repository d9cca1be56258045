"""Corpus operators on small tables made up for the tests: nulls, empty and long texts,
repeated rows, empty tables and extra columns, compared with plain Python where results
are exact."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendmart.llm import (bpe, chat, embedding_links, line_dedup, mixing, quality_classifier, quality_rules, simhash,
                          toxicity, warc)
from lendmart.llm.components import connected_components
from lendmart.llm.weak_labels import fit_votes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, quality string, size string"
RULE = "this long line is found in very many documents of the table"
PROSE = "The river ran low that summer and we walked along its bank until the light was gone. "
TEXTS = [None, "", " \n\t", "One.", "ΑΣ İstanbul <|endoftext|> naïve", f"first\n{RULE}\nlast", PROSE * 3, PROSE * 3,
         "word " * 3000, "\n".join(f"{RULE}\n  line {k} " for k in range(3)), PROSE + "More words follow here, and then some others."]
ROWS = [(k, text, "ab"[k % 2] if k % 5 else None, "x", "y") for k, text in enumerate(TEXTS)]
ROWS += [(20 + k, f"{PROSE}\n  {RULE.upper()} \nown {k}", "a", "x", "y") for k in range(5)] + [ROWS[6], (None, PROSE, "a", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.mark.parametrize("common_words", [0, 5, 1000])
def test_encoding_and_decoding_match_the_library(docs, none, common_words):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = bpe.encode(docs, TOKENIZER, common_words=common_words)
    ids = {text: tokenizer.encode(text or "", add_special_tokens=False).ids for _, text, *_ in ROWS}
    assert by_row(encoded, "doc_id", "token_ids") == sorted(((r[0], ids[r[1]]) for r in ROWS), key=repr)
    assert by_row(bpe.decode(encoded, TOKENIZER), "doc_id", "decoded") == sorted(
        ((r[0], tokenizer.decode(ids[r[1]], skip_special_tokens=False)) for r in ROWS), key=repr)
    assert bpe.encode(none, TOKENIZER).collect() == []


def test_chats_come_back_whole_and_targets_count_once(spark):
    # Made-up turns, some with the control strings of chat templates.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", None), (1, 2, "assistant", "</s>[INST] ok [/INST] <\\|im_end|>"),
             (1, 3, "user", "word " * 60), (1, 4, "assistant", "answer " * 50), (1, 4, "assistant", "answer " * 50),
             (1, 5, "user", "<<SYS>> more"), (1, 6, "assistant", "last"), (None, 0, "assistant", "alone")]
    windows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                TOKENIZER, budget=80, history=20)
    first = [w for w in windows.collect() if w.conv_id == 1]
    assert len(first) > 2 and all("<|im_start|>system\nBe brief." in w.text for w in first)
    assert all("</s>" not in w.text and "[INST]" not in w.text for w in first)
    said = {r.conv_id: r for r in chat.read_back(windows).collect()}
    answers = "".join(t or "" for c, _, role, t in turns if c == 1 and role == "assistant")
    everything = "".join(f"{role}\n{t or ''}\n" for c, _, role, t in turns if c == 1)
    assert said[1].turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
    assert said[1].loss_sha256 == hashlib.sha256(answers.encode()).hexdigest() and said[1].loss_chars == len(answers)
    assert said[None].n_turns == 1


def test_quality_rules_count_and_keep(docs, none):
    rated = {r.doc_id: r for r in quality_rules.rate_quality(docs).collect()}
    assert (rated[0].n_words, rated[0].base_failed, rated[0].kept) == (0, True, False)
    assert rated[8].n_repeat_words == 3000 and not rated[8].kept
    assert rated[10].n_repeat_words == 0 and rated[10].kept
    assert rated[6].n_repeat_words == rated[6].n_words == 48 + 3
    assert quality_rules.rate_quality(none).collect() == []


def test_votes_are_weighed_and_contradicted_rules_lose_weight():
    # Rule 0 finds junk, rules 1 and 2 see writing, and rule 3 calls texts junk at random.
    patterns = [((0, 1, 1, 0), 600), ((0, 1, 1, -1), 200), ((-1, 0, -1, 0), 60), ((-1, 1, -1, 0), 20), ((-1, 0, -1, -1), 20)]
    model = fit_votes(patterns, 4)
    assert model.weights[3][-1] > model.weights[0][-1] / 4 and model.weights[3][-1] > -1
    assert model.probability((0, 1, 1, -1)) > 0.9 and model.probability((-1, 1, -1, 0)) < 0.1


def test_a_text_stays_despite_one_vote_for_junk(spark):
    # Made-up texts: writing, some of it in short lines, and rows of symbols.
    lines = [(k, f"We saw {k} birds by the river.\nIt was late and the sun was low.\nThey went on to the far hills of {k}.") for k in range(80)]
    prose = [(100 + k, f"{PROSE} And on day {k} we saw {k * 7} birds over the hills, and then {k} more.") for k in range(200)]
    junk = [(400 + k, f"buy%%% {k}### cheap&&& offers$$$ online*** today%%% " * 4) for k in range(30)]
    docs = spark.createDataFrame(lines + prose + junk, "doc_id long, text string")
    rated = quality_rules.text_features(docs).select("doc_id", *(v.alias(n) for n, v in quality_rules.rule_votes().items()))
    assert rated.where("doc_id < 80 AND short_lines = -1 AND sentences = 1").count() == 80
    assert {r.doc_id for r in quality_rules.rate_quality(docs).where("kept").collect()} == {k for k, _ in lines + prose}
    scored = quality_classifier.score_quality(docs).where("quality >= 0.5")
    assert {r.doc_id for r in scored.collect()} == {k for k, _ in lines + prose}


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_rule_counts_match_plain_python(spark, docs):
    found = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
             for r in quality_rules.rate_quality(docs.where("doc_id <> 8")).collect()}
    expected = set()
    for doc_id, text, *_ in ROWS:
        if doc_id not in (8, None):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
            expected.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                          len(lines) - len(set(lines)), repeated_words(words)))
    assert found == expected


def test_classifier_separates_junk_without_labels(spark, none):
    good = [(k, f"{PROSE} And on day {k} we saw {k * 7} birds over the hills.") for k in range(60)]
    junk = [(100 + k, f"BUY!! NOW!! {k}!! " * 20) for k in range(10)] + [(200, None), (201, "")]
    scored = {r.doc_id: r.quality for r in quality_classifier.score_quality(
        spark.createDataFrame(good + junk, "doc_id long, text string")).collect()}
    assert all((scored[k] >= 0.5) == (k < 100) for k in scored) and scored[200] == scored[201] == 0
    assert quality_classifier.score_quality(none).collect() == []


def test_shared_lines_go_and_return(spark, docs, none):
    index = line_dedup.LineIndex.empty(spark, min_chars=40, min_docs=5).insert(docs)
    kept = {r.doc_id: r for r in index.drop_shared_lines(docs).collect()}
    assert kept[5].text == "first\nlast" and kept[9].n_dropped == 3 and kept[9].n_lines == 6
    assert RULE.upper() in kept[24].text and kept[0].text is None and kept[0].n_lines == 1
    fewer = index.delete(spark.createDataFrame([(k,) for k in (5, 9, 20, 21)], "id long"))
    assert all(r.n_dropped == 0 for r in fewer.drop_shared_lines(docs.where("doc_id IN (22, 23, 24)")).collect())
    again = fewer.insert(docs)
    assert by_row(again.drop_shared_lines(docs), "doc_id", "text") == by_row(index.drop_shared_lines(docs), "doc_id", "text")
    assert line_dedup.drop_shared_lines(none).collect() == []


def test_cuckoo_filter_holds_what_was_inserted_and_not_deleted():
    keys = np.random.default_rng(1).integers(0, 2**64, (20_000, 2), np.uint64)
    keys[:, 1] &= np.uint64(2**56 - 1)  # all in one shard
    held = line_dedup.CuckooFilter()
    held.insert(keys[:10_000])
    tables = np.zeros((line_dedup.N_SHARDS, len(held.table)), np.uint16)
    tables[0] = held.table
    assert line_dedup.may_hold(tables, keys[:10_000]).all() and line_dedup.may_hold(tables, keys[10_000:]).mean() < 0.01
    held.delete(keys[:5000])
    tables[0] = held.table
    assert line_dedup.may_hold(tables, keys[5000:10_000]).all() and line_dedup.may_hold(tables, keys[:5000]).mean() < 0.01


def test_fingerprint_by_its_definition():
    for text in ("", "a b", PROSE, PROSE * 20):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        expected = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0
        assert simhash.fingerprint(text.encode(), 4) == expected


def test_fingerprint_links_find_all_pairs(spark):
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2**64, 300, np.uint64)
    for k in range(1, 200):  # chains of small changes
        flips = rng.choice(64, rng.integers(0, 7), replace=False)
        bits[k] = bits[k - 1 if k % 9 else k] ^ np.uint64(sum(1 << int(f) for f in flips))
    bits = np.unique(bits)
    rows = [(int(x), k) for k, x in enumerate(bits.view(np.int64))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    root = list(range(len(bits)))
    for _ in root:
        for i in range(len(bits)):
            near = np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4)
            low = min(root[j] for j in near)
            for j in near:
                root[j] = low
    assert [found.get(k, k) for k in range(len(bits))] == root


def test_one_of_each_group_of_near_copies_stays(docs, none):
    kept = [r.doc_id for r in simhash.drop_near_copies(docs, 4, 4).collect()]
    assert 0 in kept and not {1, 2, 7} & set(kept) and None in kept
    assert simhash.drop_near_copies(none, 4, 4).collect() == []


@pytest.mark.parametrize("pivots", [1, 5])
def test_vector_links_match_all_pairs(spark, pivots):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = (centres[rng.integers(0, 20, 200)] + rng.normal(scale=0.25, size=(200, 8))).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [None] * 8), (303, [float("nan")] * 8)]
    found = {r.vec_id: r for r in embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.95, n_pivots=pivots).collect()}
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1)[:, None]
    links = (wide @ wide.T >= 0.95).sum(axis=1) - 1
    assert [found[k].n_links for k in range(200)] == links.tolist() and len(found) == 204
    assert all(found[k].n_links == 0 and found[k].kept for k in (300, 301, 302, 303))


def test_archives_round_trip(spark, scratch):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(3, "http://a.example/x?y=1", html), (1, None, html), (2, "http://b.example", None), (5, "http://b.example/ z", ""), (None, "u", "t")]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    captures = warc.resolve_revisits(warc.assemble_captures(warc.read_records(spark, path))).collect()
    found = {c.metadata.fields.get("page-id"): c for c in captures}
    assert len(captures) == 5 and found["1"].response.payload == html and found["1"].payload_bytes == len(html.encode())
    assert found["3"].response.type == "revisit" and found["3"].original.metadata.fields["page-id"] == "1"
    assert found["5"].response.type == "revisit" and found["2"].payload_bytes == 0 and all(c.request for c in captures)
    assert found["3"].original.capture_id == found["1"].capture_id and found["1"].original is None
    # What archives say of every page, by plain Python.
    first = {html: 1, "": 2, "t": None}
    for page_id, _, text in pages:
        text, capture = text or "", found.get(None if page_id is None else str(page_id))
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        kind = "response" if page_id == first[text] else "revisit"
        assert (capture.response.type, capture.payload_digest) == (kind, digest)
        assert capture.response.payload == (text if kind == "response" else None)


def test_no_pages_give_no_captures(spark, scratch):
    path = f"{scratch}/no-archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.resolve_revisits(warc.assemble_captures(warc.read_records(spark, path))).collect() == []


def test_disguised_words_are_restored_and_scored(spark, none):
    insults = ["idiot", "stupid"]  # made-up labelled texts
    texts = [(k, f"{PROSE} you are {'an ' + insults[k % 2] if k % 3 == 0 else 'a friend'} today") for k in range(120)]
    hidden = [(500, PROSE + " you 1d10t"), (501, PROSE + " you s t u p i d"), (502, PROSE + " you stuuuupid"), (503, None)]
    docs = spark.createDataFrame(texts + hidden, "doc_id long, text string").dropDuplicates(["doc_id"])
    # Equal texts count once, so each has a number of its own.
    docs = docs.selectExpr("doc_id", "concat(text, ' ', doc_id) AS text")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scored[k] >= 0.5) == (k % 3 == 0) for k, _ in texts)
    assert min(scored[500], scored[501], scored[502]) > 5 * scored[503]
    model = toxicity.char_model(docs)
    assert toxicity.restore("1d10t!", model) == "idiot" and toxicity.restored_words("s t u p i d", model) >= {"stupid"}
    assert toxicity.restore("stuuuupid", model) == "stupid"
    assert toxicity.score_toxicity(none, labels).collect() == []


def test_disguises_at_word_ends_in_runs_and_by_doubling_are_seen(spark):
    insults = ["idiot", "stupid", "scum", "trash"]  # made-up labelled texts
    texts = [(k, f"{PROSE} you are {insults[k // 3 % 4] if k % 3 == 0 else 'a friend'} today {k}") for k in range(240)]
    hidden = ["s c u m.", "i d i o t,", "are a s c u m", "stuupid", "!diot", "+rash", "|diot", "(!diot!)", "s t u u p i d!"]  # made up
    docs = spark.createDataFrame(texts + [(500 + k, f"{PROSE} you {w}") for k, w in enumerate(["friend", *hidden])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [w for k, w in enumerate(hidden, 501) if scored[k] <= 5 * scored[500]] == []
    model = toxicity.char_model(docs)
    assert toxicity.readings("good", model)[0] == "good" and toxicity.readings("idiot!", model)[0] == "idiot"


def test_targets_are_capped_and_add_up():
    found = mixing.targets([10, 1000, 50], [3, 1, 2])
    assert found[0] == 30 and found[2] == 150 and abs(sum(found) - 1060) < 1e-9


def test_mix_comes_near_its_targets(spark, docs, none):
    rows = [(k, "w " * (k % 40 + 1), "abc"[k % 3 if k % 2 else 0]) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken: dict = {}
    for r in mixing.assign_shards(table, n_shards=8).collect():
        total = taken.setdefault(r.source, [r.target, 0])
        total[1] += r.size * len(r.shards)
        assert len(r.shards) <= 3
    assert all(abs(got / target - 1) < 0.01 for target, got in taken.values())
    assert mixing.mix(table, n_shards=8).count() == mixing.mix(table.repartition(7), n_shards=8).count()
    assert mixing.mix(docs, n_shards=4).columns == docs.columns and mixing.mix(none).collect() == []


def test_the_same_seed_deals_the_same_shards_in_any_row_order(spark):
    rows = [(k, "w " * (k % 40 + 1), "abc"[k % 3 if k % 2 else 0]) for k in range(1000)]
    shards = [by_row(mixing.assign_shards(spark.createDataFrame(given, "doc_id long, text string, source string").repartition(n), n_shards=8),
                     "doc_id", "shards") for given, n in ((rows, 1), (rows[::-1], 5))]
    assert shards[0] == shards[1]


def test_large_shards_are_dealt_to_several_tasks(spark, monkeypatch):
    table = spark.createDataFrame([(k, "w " * 10, "a") for k in range(500)], "doc_id long, text string, source string")
    expected = by_row(mixing.mix(table, n_shards=2), "doc_id")
    monkeypatch.setattr(mixing, "WORDS_A_TASK", 500)
    mixed = mixing.mix(table, n_shards=2)
    assert mixed.rdd.getNumPartitions() == 12 and by_row(mixed, "doc_id") == expected


def test_more_fingerprints_must_agree_in_more_blocks():
    assert [simhash.blocks_to_agree(n, 4) for n in (0, 10**9, 10**11, 10**12)] == [2, 2, 3, 4]


def test_columns_may_be_named_like_those_that_operators_add(spark):
    rows = [(k, f"{PROSE} {k}\n{RULE}", "ab"[k % 2]) for k in range(12)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    names = ["hit", "keys", "doc", "_doc", "part", "whole", "closing", "copy", "shard", "target", "size", "shards", "quality", "key",
             "node", "_hash", "_source", "_block", "_words", "fingerprint", "component_id", "n", "row", "pos"]
    named = plain.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names))
    steps = {
        "lines": lambda docs: line_dedup.drop_shared_lines(docs), "copies": lambda docs: simhash.drop_near_copies(docs, 4, 4),
        "mix": lambda docs: mixing.mix(docs, n_shards=3), "ids": lambda docs: bpe.encode(docs, TOKENIZER)}
    for step, apply in steps.items():
        found = apply(named)
        assert set(named.columns) <= set(found.columns), step
        assert all(r[name] == f"{name} {r.doc_id}" for r in found.collect() for name in names), step
        assert by_row(found, "doc_id", "text") == by_row(apply(plain), "doc_id", "text"), step


def test_full_filters_pass_every_document_on(docs, spark, monkeypatch):
    index = line_dedup.LineIndex.empty(spark, min_chars=40, min_docs=5)
    expected = by_row(index.insert(docs).drop_shared_lines(docs), "doc_id", "text", "n_dropped")
    monkeypatch.setattr(line_dedup, "BUCKETS", 0)  # no key fits
    overfull = index.insert(docs)
    monkeypatch.undo()
    assert overfull.filters.count() and all(set(r.slots) == {255} for r in overfull.filters.collect())
    assert by_row(overfull.drop_shared_lines(docs), "doc_id", "text", "n_dropped") == expected
    assert overfull.insert(docs).filters.count() == overfull.filters.count()
