"""Aligning the tokens of two tokenizers: which tokens of one cover which of the other.

Neither tokenizer joins text across the beginning of a run of spaces, so texts are cut there
into parts, and each different part is tokenized and aligned once for all texts of a slice.
Everything is done on Arrow tables: the parts' token lists are flattened with the indices of
their parents, lengths in bytes are summed up within each part, and a full join on part and
end gives every stretch between two token ends. Each such stretch is a link: it lies in
exactly one token of either side. Where both sides end, a group ends.

How many documents hold a linked pair of tokens is counted per worker and summed up by
Spark. Workers get the counts of the pairs that recur most, up to a fixed number; those of
other pairs are joined to the documents that hold them. Texts are tokenized once: what follows
reads the stored links of each document.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.batches import with_columns
from lendmart.llm.common import most_common
from lendmart.llm.storage import stored
from lendmart.llm.words import text_bytes, text_slices

# How the byte-level tokenizer splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs whose counts every worker holds, in 17 bytes each.
COMMON_PAIRS = 1_000_000
SLICE_BYTES = 4_000_000


class Tokenizers:
    """A byte-level one (file of ranks) and one of pieces, with the bytes of every token."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.space = [self.second.piece_to_id("▁")]
        by_id = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            by_id[rank] = token
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        is_byte = self.second.is_byte
        self.bytes = (pa.array(by_id, pa.binary()), pa.array(
            [bytes([int(x[3:-1], 16)]) if is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)], pa.binary()))

    def encode(self, parts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each part, which begins with a space; the second tokenizer adds that itself."""
        kind = pa.list_(pa.int32())
        return (pa.array(list(map(self.first.encode_ordinary, parts)), kind),
                pa.array([ids or self.space for ids in self.second.encode([x[1:] for x in parts], num_threads=1)], kind))


def _ends(ids: pa.Array, spellings: pa.Array, name: str) -> pa.Table:
    """Every token with the place of its end: the part's index and the bytes up to there."""
    parent, token = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids)
    lengths = pc.binary_length(spellings).take(token).to_numpy()
    total = np.cumsum(lengths, dtype=np.int64)
    first = np.flatnonzero(np.diff(parent, prepend=-1))
    before = np.repeat(total[first] - lengths[first], np.diff(np.append(first, len(parent))))
    return pa.table({"end": parent.astype(np.int64) << 32 | total - before, name: token})


def _offsets(group: np.ndarray, groups: int) -> pa.Array:
    """Where each group begins in rows sorted by group, and the end of the last."""
    return pa.array(np.append(0, np.cumsum(np.bincount(group, minlength=groups))).astype(np.int32))


def _links(ids: list[pa.Array], spellings: tuple[pa.Array, pa.Array]) -> pa.Table:
    """A row for every link of the parts, in order: part, the two ids in one number, and
    whether a token of the first side (in_a) or of the second (in_b) ends there."""
    sides = [_ends(x, known, name) for x, known, name in zip(ids, spellings, "ab")]
    sides = [side.append_column(f"in_{name}", pa.array(np.ones(len(side), bool))) for side, name in zip(sides, "ab")]
    joined = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    # Where one side goes on, its token is the next one that ends.
    a, b = (pc.fill_null_backward(joined[name]).to_numpy().astype(np.int64) for name in "ab")
    return pa.table({"part": (joined["end"].to_numpy() >> 32).astype(np.int32), "pair": a << 32 | b,
                     "in_a": pc.is_valid(joined["in_a"]), "in_b": pc.is_valid(joined["in_b"])})


def _written(links: pa.Table, parts: int) -> tuple[np.ndarray, pa.Array]:
    """How many groups each part has, and the groups as text: a1,a2|b1;a3|b2."""
    in_a, in_b, pair = (links[name].to_numpy() for name in ("in_a", "in_b", "pair"))
    closes = in_a & in_b
    group, groups = np.cumsum(closes) - closes, int(closes.sum())
    sides = [pc.binary_join(pa.ListArray.from_arrays(_offsets(group[ends], groups), pa.array(ids[ends]).cast(pa.string())), ",")
             for ends, ids in ((in_a, pair >> 32), (in_b, pair & 0xFFFFFFFF))]
    part = links["part"].to_numpy()[closes]
    texts = pc.binary_join_element_wise(*sides, "|")
    return np.bincount(part, minlength=parts), pc.binary_join(pa.ListArray.from_arrays(_offsets(part, parts), texts), ";")


def _pairs_of_texts(text: np.ndarray, code: np.ndarray, links: pa.Table) -> pa.Table:
    """(text, pair, times): how often each text links a pair."""
    held = pa.table({"text": text, "code": code}).group_by(["text", "code"], use_threads=False).aggregate([([], "count_all")])
    linked = links.group_by(["part", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("part")
    part, code = linked["part"].to_numpy(), held["code"].to_numpy()
    first = np.searchsorted(part, code)
    sizes = np.searchsorted(part, code, "right") - first
    rows = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    times = linked["count_all"].to_numpy()[rows] * np.repeat(held["count_all"].to_numpy(), sizes)
    found = pa.table({"text": np.repeat(held["text"].to_numpy(), sizes), "pair": linked["pair"].to_numpy()[rows], "times": times})
    return found.group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("text")


def align_texts(texts: pa.Array, tokenizers: Tokenizers) -> dict[str, pa.Array]:
    """The alignment of each text: its numbers of tokens, groups and links, a digest of its
    groups, and the pairs it links with how often it does."""
    spaced = pc.binary_join_element_wise(pa.scalar(b" "), pc.fill_null(texts.cast(pa.binary()), b""), pa.scalar(b""))
    data, places = text_bytes(spaced)
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[places[:-1]] = True
    starts = np.flatnonzero(begins).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, np.int32(len(data)))), pa.py_buffer(data)])
    parts = parts.dictionary_encode()
    parts, code = parts.dictionary, parts.indices.to_numpy()
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(starts, places)))
    ids = tokenizers.encode(parts.cast(pa.string()).to_pylist())
    # A text has tokens only if all of its parts come back as they were, from both sides.
    sound = np.logical_and.reduce([
        pc.equal(pc.binary_join(pa.ListArray.from_arrays(x.offsets, known.take(x.flatten())), b""), parts).to_numpy(zero_copy_only=False)
        for x, known in zip(ids, tokenizers.bytes)])
    whole = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
    whole[text[~sound[code]]] = False
    ids = [pc.if_else(pa.array(sound), x, pa.scalar([], x.type)) for x in ids]
    links = _links(ids, tokenizers.bytes)
    groups, written = _written(links, len(parts))
    text, code = text[whole[text]], code[whole[text]]
    total = lambda of_part: pa.array(np.bincount(text, of_part[code], len(texts)).astype(np.int64))
    written = pc.binary_join(pa.ListArray.from_arrays(_offsets(text, len(texts)), written.take(pa.array(code))), ";")
    digests = [hashlib.sha256(x.as_buffer()).hexdigest() if held else "" for x, held in zip(written, whole)]
    linked = _pairs_of_texts(text, code, links.select(["part", "pair"])).combine_chunks()
    ends = _offsets(linked["text"].to_numpy(), len(texts))
    in_lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values))
    return {"n_a": total(pc.list_value_length(ids[0]).to_numpy()), "n_b": total(pc.list_value_length(ids[1]).to_numpy()), "n_groups": total(groups),
            "n_links": total(np.bincount(links["part"].to_numpy(), minlength=len(parts))), "groups_sha256": pa.array(digests, pa.string()),
            "_pairs": in_lists(linked["pair"].to_numpy()), "_times": in_lists(linked["times_sum"].to_numpy().astype(np.int32))}


def _align(files, text_col: str):
    def run(batches):
        tokenizers = Tokenizers(*files.value)
        for batch in text_slices(batches, text_col, SLICE_BYTES):
            yield with_columns(batch.drop_columns([text_col]), **align_texts(batch.column(text_col), tokenizers))

    return run


def _count_pairs(batches):
    for batch in batches:
        pairs = pa.table({"pair": batch.column(0).flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from pairs.rename_columns(["pair", "n"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, is_best): every linked pair of ids, how many documents hold it linked, and
    whether no other pair of its first id is in more."""
    pairs = stored(aligned.select("_pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    first = F.shiftright("pair", 32).alias("a")
    best = pairs.groupBy(first).agg(F.max("n").alias("best"))
    return stored(pairs.select("*", first).join(best, "a").select("pair", "n", (F.col("n") == F.col("best")).alias("is_best")), "pair-counts")


def _sum_counts(table):
    def run(batches):
        pairs, n, is_best = table.value
        for batch in batches:
            lists = batch.column("_pairs")
            text = pc.list_parent_indices(lists).to_numpy()
            pair, times = lists.flatten().to_numpy(), batch.column("_times").flatten().to_numpy()
            at = np.searchsorted(pairs[:-1], pair)
            known = pairs[at] == pair
            total = lambda of_pair: pa.array(np.bincount(text, of_pair[at] * known * times, batch.num_rows).astype(np.int64))
            rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            yield with_columns(batch.drop_columns(["_pairs", "_times"]), n_best=total(is_best), count_sum=total(n),
                               _rare=pa.ListArray.from_arrays(_offsets(text[~known], batch.num_rows), rare))

    return run


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str, text_col: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``docs`` with, in place of the text, its tokens aligned between a byte-level tokenizer
    (a file of ranks) and one of pieces: n_a, n_b, n_groups, n_links, groups_sha256; n_best, the
    links that are their first token's most widespread; count_sum, the documents that hold each
    link's pair, summed over links.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no
    tokens: all numbers are 0 and the digest is ''. Every row counts as a document, repeated ones
    too. Columns named like the new ones are replaced; those beginning with '_' are too, if they clash."""
    added = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "_pairs", "_times", "_rare", "_row"]
    docs, context = docs.drop(*added), docs.sparkSession.sparkContext
    contents = []
    for path in (ranks_path, pieces_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = context.broadcast(tuple(contents))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text_col)
    kept += "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    aligned = stored(docs.mapInArrow(_align(files, text_col), f"{kept}_pairs array<long>, _times array<int>")
                     .withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned)
    common = most_common(counts, common_pairs).orderBy("pair").toArrow()
    # The last row is found for pairs beyond the table; no pair equals it.
    table = context.broadcast(tuple(np.append(common[name].to_numpy(), last) for name, last in (("pair", -1), ("n", 0), ("is_best", False))))
    columns = kept + "_row long, n_best long, count_sum long, _rare array<struct<pair: long, times: int>>"
    found = stored(aligned.mapInArrow(_sum_counts(table), columns), "summed")
    rare = found.select("_row", F.inline("_rare")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    new = {"n_best": plus("n_best", F.col("_more.more_best")), "count_sum": plus("count_sum", F.col("_more.more_sum"))}
    rare = rare.select("_row", F.struct("more_best", "more_sum").alias("_more"))
    return found.join(rare, "_row", "left").select(*(new.get(c, F.col(f"`{c}`")) for c in found.columns if c not in ("_row", "_rare")))
