"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their shingles differ in few of them.
Pairs within ``max_bits`` are found without comparing all with all:

1. Equal fingerprints are one class from here on.
2. The bits are cut into ``max_bits + agree`` blocks. Two fingerprints that differ in
   ``max_bits`` bits or fewer have at least ``agree`` blocks in common, so every such pair
   meets under one of the choices of ``agree`` blocks.
3. Where fingerprints meet, each one's Hamming distances to a set of reference
   fingerprints are computed once. By the triangle inequality the distances of a linked
   pair to any reference differ by ``max_bits`` at most; pairs that differ by more are
   discarded, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.batches import LOWER, as_bytes, slices
from lendmart.llm.components import connected_components, merge_roots
from lendmart.llm.storage import stored

N_REFERENCES = 16
SEED = 42
_BYTE_ONES = np.uint64(0x0101010101010101)
_SPACE = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half the XXH64 values
    of its shingles of ``shingle_words`` words, repeats included. A shorter text is one
    shingle; one without words gives zero."""
    joined = b" ".join(text.translate(LOWER).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == _SPACE)
    n = max(1, len(gaps) + 2 - shingle_words)
    starts = [0, *(gaps[:n - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends)), np.uint64, n)
    # Eight counters of a byte each add up in one number; 255 values can't overflow them.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    padded = padded.reshape(-1, 255)
    bits = 0
    for k in range(8):
        sums = ((padded >> np.uint64(k)) & _BYTE_ONES).sum(axis=1, dtype=np.uint64)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte, count in enumerate(counts.tolist()):
            bits |= (2 * count > n) << (8 * byte + k)
    return bits


def simhash_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row; a null text counts as empty."""
    def run(batches):
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _references() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**64, N_REFERENCES, np.uint64)


def linked_in_groups(group: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by ``group``: the first row of the same group reachable over links,
    itself when there is none."""
    n, root = len(bits), np.arange(len(bits))
    table = np.stack([np.bitwise_count(bits ^ r) for r in _references()]).astype(np.int8)
    i, step = np.arange(n), 1
    while len(i := i[i + step < n]) and len(i := i[group[i] == group[i + step]]):
        left, right = i, i + step
        for distances in table:
            near = np.abs(distances[left] - distances[right]) <= max_bits
            left, right = left[near], right[near]
        true = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
        merge_roots(root, left[true], right[true])
        step += 1
    return root


def _links(max_bits: int):
    """Rows (grp, fingerprint, node) sorted by grp to links (node, node of the group's root)."""
    def found(grp, bits, node):
        root = linked_in_groups(grp, bits.view(np.uint64), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    def run(batches):
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([x, batch.column(k).to_numpy()]) for k, x in enumerate(rest)]
            if len(rows[0]):
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                yield found(*(x[:whole] for x in rows))
                rest = [x[whole:] for x in rows]
        yield found(*rest)

    return run


def blocks_to_agree(n_prints: int, max_bits: int, group: int = 1000) -> int:
    """How many blocks must agree so that about ``group`` of ``n_prints`` fingerprints meet."""
    agree = 2
    while n_prints > group << 64 * agree // (max_bits + agree):
        agree += 1
    return agree


def fingerprint_links(classes: DataFrame, max_bits: int, agree: int = 2) -> DataFrame:
    """Links (a, b) that join all classes within ``max_bits`` of each other, at most one a
    class and block choice. ``classes`` has the columns fingerprint (unique) and node.

    More ``agree`` blocks make smaller groups and more copies of each fingerprint: 2 give
    15 copies and about 21 common bits, 3 give 35 copies and about 27 bits."""
    n_blocks = max_bits + agree
    edges = [round(64 * k / n_blocks) for k in range(n_blocks + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(blocks, agree)]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for k, mask in enumerate(masks)))
    met = classes.select(F.explode(keys).alias("grp"), "fingerprint", "node")
    return (met.repartition("grp").sortWithinPartitions("grp")
            .mapInArrow(_links(max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint, component_id, the smallest id that links of
    ``max_bits`` differing bits or fewer lead to, its own included.

    Copies need no pairs: they share a fingerprint. Rows with a null id are in no link of
    their own and carry the component of their fingerprint, null if no other row has it.
    Repeated ids give repeated rows; an empty table gives none. Ids are whole numbers."""
    prints = stored(simhash_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")).where("node IS NOT NULL")
    roots = connected_components(fingerprint_links(classes, max_bits, blocks_to_agree(prints.count(), max_bits)))
    components = classes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(components, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id. Rows
    without an id stay, and rows that repeat an id stay or go together."""
    kept = simhash_groups(docs, shingle_words, max_bits, id_col, text_col).where(
        F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").select(docs.columns).union(
        docs.where(F.col(id_col).isNull()))
