"""Removing passages that an earlier document holds already.

Documents are streamed through suffix automata of the text before them; a word goes when it
lies in a match of at least ``min_words`` words. All documents refer to each other, so one
automaton can't hold what they are compared with, nor can every worker. The reference is
cut into shards by content instead:

1. Every window of ``min_words`` words has an anchor, the smallest hash of its three-word runs.
   Equal windows have equal anchors, so they meet in one shard whatever stands around them.
   Windows that follow each other with the same anchor form a piece.
2. An anchor in one document only is dropped. Where all pieces of an anchor are equal, all but the
   first document's go whole. These are most repeats, and no text is shuffled for them.
3. What is left are pieces that agree in part, as where a shared passage ends. The different ones
   go to their anchor's shard, in the order of their first documents. Each is matched against the
   automaton of those before it, which says for each window the first document that holds it.

Where pieces are equal is told by 64-bit hashes of anchor and content together.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.batches import as_bytes, with_columns
from lendmart.llm.storage import clear_shuffles, stored
from lendmart.llm.words import split_words, text_slices

ANCHOR_WORDS = 3
# The pieces of an anchor that recurs more often are taken apart into windows, which need no automaton.
MOST_PIECES = 1000
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 2 ** 64))
NO_MARKS = "CAST(ARRAY() AS ARRAY<STRUCT<place: BIGINT, windows: INT>>)"


class SuffixAutomaton:
    """All runs of the word sequences added so far, each with the first document that held it,
    if sequences are added in the order of their documents."""

    def __init__(self):
        self.following, self.shorter, self.length, self.first = [{}], [-1], [0], [None]

    def _state(self, following: dict, shorter: int, length: int, first) -> int:
        for values, value in ((self.following, following), (self.shorter, shorter), (self.length, length), (self.first, first)):
            values.append(value)
        return len(self.length) - 1

    def _split(self, state: int, word, length: int) -> int:
        """The state of the runs up to ``length`` words that ``word`` leads to from ``state``,
        parted from longer ones where they share one."""
        found = self.following[state][word]
        if self.length[found] == length:
            return found
        part = self._state(dict(self.following[found]), self.shorter[found], length, self.first[found])
        self.shorter[found] = part
        while state >= 0 and self.following[state].get(word) == found:
            self.following[state][word] = part
            state = self.shorter[state]
        return part

    def add(self, words, first) -> None:
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._split(last, word, self.length[last] + 1)
                continue
            new = self._state({}, 0, self.length[last] + 1, first)
            while last >= 0 and word not in self.following[last]:
                self.following[last][word] = new
                last = self.shorter[last]
            if last >= 0:
                self.shorter[new] = self._split(last, word, self.length[last] + 1)
            last = new

    def matches(self, words):
        """For each word the longest run ending there that was added before, at most the whole:
        its length and its state."""
        state = length = 0
        for word in words:
            while state > 0 and word not in self.following[state]:
                state = self.shorter[state]
                length = self.length[state]
            if word in self.following[state]:
                state, length = self.following[state][word], length + 1
            yield length, state

    def first_holders(self, words, run: int) -> list:
        """For each window of ``run`` words the first document that holds it, None for none."""
        found = []
        for length, state in self.matches(words):
            while length >= run and self.length[self.shorter[state]] >= run:
                state = self.shorter[state]
            found.append(self.first[state] if length >= run else None)
        return found[run - 1:]


def _hashes(words) -> np.ndarray:
    """A hash of every word, in order."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words.distinct.to_pylist())), np.uint64)[words.code]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _run_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end."""
    powers = np.cumprod(np.full(len(words) + 1, ODD))
    total = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    back = np.cumprod(np.full(len(words) + 1, INVERSE))
    return _mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _cut(id_col: str, text_col: str, run: int):
    """The pieces of each text: anchor, content (a hash), id, place (of the first word, below a
    checksum of the text) and windows."""
    def cut(batches):
        for batch in text_slices(batches, text_col):
            words = split_words(batch.column(text_col))
            n = len(words.code) - run + 1
            if n <= 0:
                continue
            hashes = _hashes(words)
            runs = hashes[ANCHOR_WORDS - 1:].copy()
            for k in range(1, ANCHOR_WORDS):
                runs = runs * ODD + hashes[ANCHOR_WORDS - 1 - k:len(hashes) - k]
            anchors = _least(_mixed(runs), run - ANCHOR_WORDS + 1)
            whole = words.text[:n] == words.text[run - 1:]
            new = np.ones(n, bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (words.text[1:n] != words.text[:n - 1])
            begins = np.flatnonzero(new & whole)
            # A piece ends before the next one, or with its text's last whole window.
            stops = np.flatnonzero(np.append(new | ~whole, True))
            windows = stops[np.searchsorted(stops, begins, "right")] - begins
            text = words.text[begins]
            first = np.searchsorted(words.text, np.arange(batch.num_rows))
            sums = np.array([zlib.crc32(x) for x in as_bytes(batch.column(text_col))], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[begins].view(np.int64)), pa.array(_run_hashes(hashes, begins, begins + windows + run - 1).view(np.int64)),
                 batch.column(id_col).take(pa.array(text)), pa.array(sums[text] << 31 | begins - first[text]), pa.array(windows.astype(np.int32))],
                names=["anchor", "content", "id", "place", "windows"])

    return cut


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _places(lists: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Of the marks in ``lists`` those that belong to their row's text: row, first word, mark."""
    row, marks = lists.value_parent_indices().to_numpy(), lists.flatten()
    place = marks.field("place").to_numpy()
    sums = np.array([zlib.crc32(x) for x in as_bytes(texts)], np.int64)
    own = np.flatnonzero(place >> 31 == sums[row])
    return row[own], place[own] & 0x7FFFFFFF, marks.take(pa.array(own))


def _extract(text_col: str, run: int):
    """The words of every marked piece. Those of a crowded anchor become their windows, each
    with its own hash for an anchor and no words."""
    def extract(batches):
        for batch in text_slices(batches, text_col):
            words = split_words(batch.column(text_col))
            hashes, first = _hashes(words), np.searchsorted(words.text, np.arange(batch.num_rows))
            row, start, marks = _places(batch.column("_marks"), batch.column(text_col))
            place, windows, anchor = (marks.field(c).to_numpy() for c in ("place", "windows", "anchor"))
            begins, crowded = first[row] + start, marks.field("crowded").to_numpy(zero_copy_only=False)
            for which in (~crowded, crowded):
                if crowded is which:
                    own = np.repeat(np.flatnonzero(which), windows[which])
                    at, sizes = _spread(begins[which], windows[which]), np.zeros(len(own), np.int64)
                    key, content = _run_hashes(hashes, at, at + run).view(np.int64), anchor[own]
                else:
                    own, at, sizes = np.flatnonzero(which), begins[which], windows[which] + np.int64(run - 1)
                    key, content = anchor[own], _run_hashes(hashes, at, at + sizes).view(np.int64)
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                held = pa.ListArray.from_arrays(ends, words.distinct.take(pa.array(words.code[_spread(at, sizes)])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content), pc.binary_join(held, b" "),
                     batch.column("_id").take(pa.array(row[own])), pa.array(place[own] + at - begins[own])],
                    names=["anchor", "content", "words", "id", "place"])

    return extract


def _match(run: int):
    """For each different piece, sorted by anchor and first document, the first document that
    holds each of its windows."""
    def match(batches):
        anchor = automaton = held = None
        for batch in batches:
            holders = []
            for key, words, first in zip(*(batch.column(c).to_pylist() for c in ("anchor", "words", "first"))):
                words = words.split()
                own = [first] * max(1, len(words) - run + 1)
                if key != anchor:
                    anchor, automaton, held = key, None, (words, first)
                elif words:
                    if automaton is None:
                        automaton = SuffixAutomaton()
                        automaton.add(*held)
                    own = [first if x is None else x for x in automaton.first_holders(words, run)]
                    automaton.add(words, first)
                holders.append(own)
            yield with_columns(batch.drop_columns(["words", "first"]), holders=pa.array(holders, pa.list_(pa.int64())))

    return match


def _remove(text_col: str, run: int):
    def remove(batches):
        for batch in text_slices(batches, text_col):
            texts = [x.split() for x in as_bytes(batch.column(text_col))]
            row, start, marks = _places(batch.column("_marks"), batch.column(text_col))
            sizes = np.array([len(x) for x in texts], np.int64)
            first = np.append(0, np.cumsum(sizes))
            covers = np.zeros(first[-1] + 1, np.int64)
            np.add.at(covers, first[row] + start, 1)
            np.add.at(covers, first[row] + start + marks.field("windows").to_numpy() + run - 1, -1)
            gone = np.cumsum(covers)[:-1] > 0
            kept = [b" ".join([w for w, x in zip(words, gone[a:b].tolist()) if not x]) if gone[a:b].any() else b" ".join(words)
                    for words, a, b in zip(texts, first, first[1:])]
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), first[:-1]) * (sizes > 0) if len(texts) else sizes
            yield with_columns(batch.drop_columns(["_marks", "_id"]), **{text_col: pa.array(kept, pa.binary()).cast(pa.string())},
                               n_words=pa.array(sizes), n_removed=pa.array(removed))

    return remove


def _find_repeats(texts: DataFrame, run: int, most_pieces: int) -> DataFrame:
    """By document: ``whole``, the pieces that go, and ``parts``, those that agree with others in part."""
    # Cut twice, as the pieces take as much room as the texts.
    pieces = texts.mapInArrow(_cut("_id", "text", run), "anchor long, content long, id long, place long, windows int")
    shared = pieces.groupBy("anchor").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.min("content").alias("one"), F.max("content").alias("other"),
        F.count("*").alias("n")).where("first < last").select(
        "anchor", "first", (F.col("one") == F.col("other")).alias("equal"), (F.col("n") > most_pieces).alias("crowded"))
    found = pieces.join(shared, "anchor").where("NOT equal OR id > first")
    return stored(found.groupBy("id").agg(
        F.collect_set(F.when(F.col("equal"), F.struct("place", "windows"))).alias("whole"),
        F.collect_set(F.when(~F.col("equal"), F.struct("place", "windows", "anchor", "crowded"))).alias("parts")), "repeats")


def _extract_pieces(texts: DataFrame, repeats: DataFrame, run: int) -> DataFrame:
    parts = repeats.where(F.size("parts") > 0).select(F.col("id").alias("_id"), F.col("parts").alias("_marks"))
    return stored(texts.join(parts, "_id").mapInArrow(
        _extract("text", run), "anchor long, content long, words binary, id long, place long"), "pieces")


def _mark_earlier(repeats: DataFrame, pieces: DataFrame, run: int) -> DataFrame:
    """(_id, _marks): all places of each document that an earlier one holds."""
    different = pieces.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.any_value("words").alias("words"))
    matched = different.repartition("anchor").sortWithinPartitions("anchor", "first").mapInArrow(
        _match(run), "anchor long, content long, holders array<long>")
    held = pieces.select("anchor", "content", "id", "place").join(matched, ["anchor", "content"])
    windows = held.select("id", "place", F.posexplode("holders").alias("k", "holder")).where("holder < id")
    mark = F.struct((F.col("place") + F.col("k")).alias("place"), F.lit(1).alias("windows"))
    more = windows.groupBy("id").agg(F.collect_set(mark).alias("more"))
    return stored(repeats.select("id", "whole").join(more, "id", "left").select(
        F.col("id").alias("_id"), F.concat("whole", F.coalesce("more", F.expr(NO_MARKS))).alias("_marks")), "marks")


def drop_earlier_passages(docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text",
                          most_pieces: int = MOST_PIECES) -> DataFrame:
    """``docs`` without the words covered by a window of ``min_words`` words that also begins in a
    document with a smaller id, and with n_words (before) and n_removed. What is kept is joined by
    single spaces. Windows are judged on the given texts, not on what is left of them.

    Null and empty texts have no words and give an empty text. Rows with equal ids are one
    document, which repeats nothing of itself; rows with a null id stay whole and count for no
    other. Columns named like the new ones, _id or _marks are replaced."""
    docs = docs.drop("n_words", "n_removed", "_id", "_marks").withColumn("_id", F.col(f"`{id_col}`").cast("long"))
    texts = docs.where("_id IS NOT NULL").select("_id", F.col(f"`{text_col}`").alias("text"))
    repeats = _find_repeats(texts, min_words, most_pieces)
    clear_shuffles(docs.sparkSession)
    pieces = _extract_pieces(texts, repeats, min_words)
    clear_shuffles(docs.sparkSession)
    marks = _mark_earlier(repeats, pieces, min_words)
    clear_shuffles(docs.sparkSession)
    rows = docs.join(marks, "_id", "left").withColumn("_marks", F.coalesce("_marks", F.expr(NO_MARKS))).select(*(f"`{c}`" for c in docs.columns), "_marks")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_id")
    return rows.mapInArrow(_remove(text_col, min_words), f"{kept}, n_words long, n_removed long")
