"""Importance resampling: drawing the documents that look most like a target set of texts.

Every run of one to three words is a feature and falls into one of a fixed number of buckets
by its checksum. A bucket gains by how much more common it is in the target texts than in
the documents. A document's weight is the sum of its features' gains; with random noise
added (Gumbel's), taking the highest scores draws documents in proportion to their
likelihood under the target.

In Python workers the features of a slice of texts are interned in an open-addressed table:
the xxHash64 of a feature's words gives its slot, and the words themselves are compared
there. A checksum is then taken once for each different feature.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.batches import with_columns
from lendmart.llm.storage import stored
from lendmart.llm.words import ALPHANUMERIC, split_words, text_slices

BUCKETS = 10_000
LONGEST_FEATURE = 3  # words
# Of text, at once: the tables of a slice then fit a processor's cache.
SLICE_BYTES = 1_000_000
# The constants of xxHash64.
P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(keys: np.ndarray) -> np.ndarray:
    """The xxHash64, with seed 0, of each 64-bit integer's bytes."""
    found = _rotated(_rotated(keys * P2, 31) * P1 ^ (P5 + np.uint64(8)), 27) * P1 + P4
    found = (found ^ found >> np.uint64(33)) * P2
    found = (found ^ found >> np.uint64(29)) * P3
    return found ^ found >> np.uint64(32)


def intern(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys get one slot of an open-addressed table. Returns each key's slot, and for
    each slot the place of a key that is in it, -1 for none."""
    size = 1 << (2 * len(keys)).bit_length()
    slots, held = (xxhash64(keys) & np.uint64(size - 1)).astype(np.int32), np.full(size, -1, np.int32)
    left, at, wanted = np.arange(len(keys), dtype=np.int32), slots, keys
    while left.size:
        free = held[at] < 0
        held[at[free]] = left[free]  # of several keys one stays
        other = np.flatnonzero(keys[held[at]] != wanted)
        left, wanted = left[other], wanted[other]
        at = slots[left] = (at[other] + 1) & (size - 1)
    return slots, held


# What one more byte makes of a CRC-32, by its lowest byte.
_STEP = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)


# By number of zero bytes; filled as word lengths come up.
_ZEROS_AFTER = {0: np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)}


def _zeros_after(n: int) -> np.ndarray:
    """What ``n`` zero bytes make of a CRC-32, for every value of each of its four bytes."""
    if n in _ZEROS_AFTER:
        return _ZEROS_AFTER[n]
    half = _zeros_after(n // 2)
    found = _moved(half, half)
    if n % 2:
        found = found >> np.uint32(8) ^ _STEP[found & 255]
    if len(_ZEROS_AFTER) < 4096:
        _ZEROS_AFTER[n] = found
    return found


def _moved(table: np.ndarray, crc: np.ndarray, start=0) -> np.ndarray:
    """``crc`` moved on by the ``table`` that begins at ``start``."""
    flat, found = table.reshape(-1), np.zeros(crc.shape, np.uint32)
    for k in range(4):
        found ^= flat[(crc >> np.uint32(8 * k) & np.uint32(255)) + (start + 256 * k)]
    return found


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For features of one word, of two, and so on: the index of each one's text, its slot, and
    the bucket of each slot, -1 where it is free."""
    words = split_words(texts, ALPHANUMERIC)
    distinct = words.distinct.to_pylist()
    alone = np.array([*map(zlib.crc32, distinct)], np.uint32)
    lengths, which = np.unique([len(w) for w in distinct], return_inverse=True)
    # The CRC-32 of two texts joined is the first one's, moved on by the second one's length, and the second one's.
    moves = np.array([_zeros_after(int(n) + 1) for n in lengths], np.uint32)
    spaced = alone ^ _moved(np.array([_zeros_after(int(n)) for n in lengths], np.uint32), np.full(len(alone), zlib.crc32(b" "), np.uint32), which * 1024)
    yield words.text, words.code, (alone % buckets).astype(np.int32)
    # A feature is one that is a word shorter, and a word more.
    shorter, crc = words.code, alone
    for more in range(1, LONGEST_FEATURE):
        whole = np.flatnonzero(words.text[more:] == words.text[:-more])
        if len(whole) == 0:
            return
        before, last = shorter[whole], words.code[whole + more]
        slots, held = intern(before.astype(np.uint64) << np.uint64(32) | last.astype(np.uint64))
        used = np.flatnonzero(held >= 0)
        before, last = before[held[used]], last[held[used]]
        joined = np.zeros(len(held), np.uint32)
        joined[used] = _moved(moves, crc[before], which[last] * 1024) ^ spaced[last]
        yield words.text[whole], slots, (joined % buckets).astype(np.int32)
        shorter, crc = np.zeros(len(words.code), np.int32), joined
        shorter[whole] = slots


def _count(buckets: int):
    def run(batches):
        total = np.zeros(buckets)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for _, slots, bucket in _features(batch.column("text"), buckets):
                total += np.bincount(bucket, np.bincount(slots, minlength=len(bucket)), buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held].astype(np.int64))], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = texts.select(F.col(text_col).alias("text")).mapInArrow(_count(buckets), "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target than in
    the source, one more feature being counted in each bucket of both; whole numbers."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([float(math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))) for a, b in zip(source.tolist(), target.tolist())])


def _weigh(gains: np.ndarray, text_col: str):
    def run(batches):
        for batch in text_slices(batches, text_col, SLICE_BYTES):
            found, weights = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for text, slots, bucket in _features(batch.column(text_col), len(gains)):
                found += np.bincount(text, minlength=batch.num_rows)
                weights += np.bincount(text, gains[bucket][slots], batch.num_rows)
            yield with_columns(batch.drop_columns([text_col]), n_features=pa.array(found), weight=pa.array(weights.astype(np.int64)))

    return run


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                       buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_features, weight, score and rank in place of the text; join by id to
    have it. ``rank`` numbers the drawn documents from the highest score on: ``percent`` of
    those with ``min_words`` words or more, rounded down, equal scores by id. Others have null.

    Null and empty texts have no features and weigh 0. Repeated rows are ranked one by one; a
    null id counts as an empty one in the noise and comes first among equal scores. Without target
    texts all buckets are equally likely there. Columns named like the new ones are replaced."""
    added = ["n_features", "weight", "score", "rank"]
    docs = docs.drop(*added)
    gains = bucket_gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets))
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text_col)
    # Stored, as sorting reads its rows twice.
    weighed = stored(docs.mapInArrow(_weigh(gains, text_col), f"{columns}n_features long, weight long"), "weights")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 2.0 ** 32)))
    # A text of n words, three or more, has 3 n - 3 features.
    least = sum(max(0, min_words - k) for k in range(LONGEST_FEATURE))
    rows = weighed.select(F.struct("*").alias("doc"), (F.col("weight") + noise).alias("score"), (F.col("n_features") >= least).alias("may"))
    # Sorted over all partitions; a row's place there is its rank, once the partitions before are counted.
    order = [F.desc("may"), F.desc("score"), F.asc(f"doc.{id_col}")]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "scores")
    part, before = F.shiftright("place", 33), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).agg(F.count_if("may").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("place").bitwiseAND(2 ** 33 - 1) + 1
    drawn = F.col("may") & (rank <= F.floor(F.col("all") * percent / 100))
    return rows.withColumn("part", part).join(F.broadcast(parts), "part").select("doc.*", "score", F.when(drawn, rank).alias("rank"))
