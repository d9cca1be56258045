"""Removal of lines that many documents share, kept up to date as documents come and go.

The index has three parts:

* ``references``: one row for each line key and document that holds it. It is exact; a
  key's reference count is its number of rows, and taking a document out restores every
  count, so that lines come back once few enough documents share them.
* ``shared``: the keys whose count has reached the limit. It is stored, not derived when
  read, so that a join with the references can split the rows of a very common line.
* ``filters``: a cuckoo filter for each shard of keys, which holds the keys whose count
  has reached the limit. Cuckoo filters support deletion, so a key leaves when its count
  falls. They tell in the scan which documents can have such a line at all; the others
  are passed on without a shuffle. Hits are verified against the exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.batches import LOWER, as_bytes, slices, with_columns
from lendmart.llm.common import free_names
from lendmart.llm.storage import stored

N_SHARDS = 64
SLOTS = 4
BUCKETS = 1 << 14
MOST_KICKS = 500
FULL = 65535
FULL_TABLE = b"\xff" * (2 * BUCKETS * SLOTS)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit key of the line without white space at its ends and with A-Z lower-cased;
    None when fewer than ``min_chars`` code points are left."""
    line = line.strip().translate(LOWER)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks (never 0) and both buckets of keys, each given as two 64-bit numbers."""
    marks = (keys[:, 0] % np.uint64(65534) + np.uint64(1)).astype(np.int64)
    first = (keys[:, 1] % np.uint64(BUCKETS)).astype(np.int64)
    return marks, first, first ^ _apart(marks)


def _apart(mark):
    """What leads from either bucket of a mark to the other one."""
    return mark * 0x5BD1 % BUCKETS


def _numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


class CuckooFilter:
    """A set of keys as 16-bit marks in buckets: no false negatives, few false positives,
    and deletion of what was inserted. A filter that has run full answers yes to all."""

    def __init__(self, table: bytes | None = None):
        self.table = np.frombuffer(table, np.uint16).copy() if table else np.zeros(BUCKETS * SLOTS, np.uint16)

    def _find(self, mark: int, buckets: list[int]) -> int | None:
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.table[slot] == mark:
                    return slot
        return None

    def insert(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(x.tolist() for x in _places(keys))):
            for kick in range(MOST_KICKS):
                free = self._find(0, buckets)
                if free is not None:
                    self.table[free] = mark
                    break
                bucket = buckets[-1]
                slot = bucket * SLOTS + kick % SLOTS
                mark, self.table[slot] = int(self.table[slot]), mark
                buckets = [bucket ^ _apart(mark)]
            else:
                self.table[:] = FULL
                return

    def delete(self, keys: np.ndarray) -> None:
        if (self.table == FULL).all():
            return
        for mark, *buckets in zip(*(x.tolist() for x in _places(keys))):
            held = self._find(mark, buckets)
            if held is not None:
                self.table[held] = 0


def may_hold(tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filters may hold. ``tables`` has all shards' tables in order."""
    marks, first, second = _places(keys)
    start = _shard(keys) * BUCKETS
    rows = tables.reshape(-1, SLOTS)
    at = np.concatenate([rows[start + first], rows[start + second]], axis=1)
    return ((at == marks[:, None]) | (at == FULL)).any(axis=1)


def _shard(keys: np.ndarray) -> np.ndarray:
    return (keys[:, 1] >> np.uint64(56)).astype(np.int64) % N_SHARDS


def _shard_of(key: str):
    """``_shard`` as a column: the last byte decides."""
    return (F.conv(F.hex(F.substring(key, 16, 1)), 16, 10).cast("int") % N_SHARDS).alias("shard")


def _line_keys(text: bytes, min_chars: int) -> set[bytes]:
    return {line_key(line, min_chars) for line in text.split(b"\n")} - {None}


def _referenced(min_chars):
    def run(batches):
        for batch in slices(batches):
            rows, keys = [], []
            for row, text in enumerate(as_bytes(batch.column(1))):
                found = _line_keys(text, min_chars)
                rows += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    return run


def _updated(group, changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after some keys have left it and others have come."""
    held = CuckooFilter(filters["slots"][0] if len(filters) else None)
    came = changes["by"] > 0
    held.delete(_numbers(changes["key"][~came]))
    held.insert(_numbers(changes["key"][came]))
    return pd.DataFrame({"shard": [group[0]], "slots": [held.table.tobytes()]})


def _screened(tables, min_chars, text_col, hit_col):
    """Documents with their number of lines and whether one of them may be shared."""
    def run(batches):
        for batch in slices(batches):
            texts = as_bytes(batch.column(text_col))
            keys = [_line_keys(text, min_chars) for text in texts]
            of = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            hits = np.zeros(len(keys), bool)
            if len(of):
                hits[of[may_hold(tables.value, _numbers([k for found in keys for k in found]))]] = True
            yield with_columns(batch, **{
                "n_lines": pa.array([t.count(b"\n") + 1 for t in texts], pa.int64()), hit_col: pa.array(hits)})

    return run


def _without_lines(min_chars, text_col, keys_col):
    def run(batches):
        for batch in slices(batches):
            texts, dropped = batch.column(text_col).to_pylist(), []
            for row, keys in enumerate(batch.column(keys_col).to_pylist()):
                if not keys:
                    dropped.append(0)
                    continue
                keys = set(keys)
                lines = texts[row].encode().split(b"\n")
                kept = [line for line in lines if line_key(line, min_chars) not in keys]
                texts[row] = b"\n".join(kept).decode()
                dropped.append(len(lines) - len(kept))
            yield with_columns(batch.drop_columns([keys_col]), **{
                text_col: pa.array(texts, pa.string()), "n_dropped": pa.array(dropped, pa.int64())})

    return run


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents, with ``min_chars`` code points or more each.

    A line is shared when ``min_docs`` documents or more hold it. Documents are told apart
    by their id; rows with a null id are not indexed. ``insert`` and ``delete`` return a
    new index and leave this one as it was."""

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        return cls(spark.createDataFrame([], "doc_id long, key binary"),
                   spark.createDataFrame([], "key binary, last_doc long"),
                   spark.createDataFrame([], "shard int, slots binary"), min_chars, min_docs)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with ``docs`` in it. Inserting a document again changes nothing."""
        new = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(
            _referenced(self.min_chars), "doc_id long, key binary")
        return self._with(self.references.union(new).distinct())

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids are the first column of ``ids``."""
        gone = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id"))
        return self._with(self.references.join(gone, "doc_id", "left_anti"))

    def _with(self, references: DataFrame) -> LineIndex:
        references = stored(references, "line-references")
        counted = references.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
        shared = stored(counted.where(F.col("n") >= self.min_docs).select("key", "last_doc"), "shared-lines")
        changes = self.shared.select("key", F.lit(-1).alias("by")).union(shared.select("key", F.lit(1)))
        changes = changes.groupBy("key").agg(F.sum("by").alias("by")).where("by <> 0").select(_shard_of("key"), "key", "by")
        # A shard with more keys than slots answers yes to all, and no task gets its keys.
        full = F.broadcast(changes.groupBy("shard").agg(F.count_if(F.col("by") > 0).alias("came"))
                           .where(F.col("came") > BUCKETS * SLOTS).select("shard")
                           .union(self.filters.where(F.col("slots") == F.lit(FULL_TABLE)).select("shard")).distinct())
        filters = changes.join(full, "shard", "left_anti").groupBy("shard").cogroup(
            self.filters.join(full, "shard", "left_anti").groupBy("shard")).applyInPandas(_updated, "shard int, slots binary")
        filters = filters.union(full.withColumn("slots", F.lit(FULL_TABLE)))
        return replace(self, references=references, shared=shared, filters=stored(filters, "line-filters"))

    def drop_shared_lines(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` without the lines that are shared, except in the document with the
        largest id of those that hold them; plus n_lines (before) and n_dropped.

        A null text counts as one empty line and stays null. Existing columns of the two
        names are replaced. All filters together have a fixed size, so they are sent to
        every worker."""
        docs = docs.drop("n_lines", "n_dropped")
        hit, keys, doc = free_names(docs, "hit", "keys", "doc")
        tables = np.zeros((N_SHARDS, BUCKETS * SLOTS), np.uint16)
        for row in self.filters.toLocalIterator():
            tables[row.shard] = np.frombuffer(row.slots, np.uint16)
        tables = docs.sparkSession.sparkContext.broadcast(tables)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
        screened = docs.mapInArrow(_screened(tables, self.min_chars, text_col, hit), f"{columns}, n_lines long, {hit} boolean")
        drops = (self.references.join(self.shared, "key").where("doc_id <> last_doc")
                 .groupBy("doc_id").agg(F.collect_set("key").alias(keys)).withColumnRenamed("doc_id", doc))
        verified = (screened.where(F.col(hit)).join(drops, F.col(id_col).cast("long") == F.col(doc), "left")
                    .drop(doc, hit)
                    .mapInArrow(_without_lines(self.min_chars, text_col, keys), f"{columns}, n_lines long, n_dropped long"))
        return screened.where(~F.col(hit)).drop(hit).withColumn("n_dropped", F.lit(0).cast("long")).union(verified)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Index ``docs`` and drop the lines they share."""
    index = LineIndex.empty(docs.sparkSession, min_chars, min_docs).insert(docs, id_col, text_col)
    return index.drop_shared_lines(docs, id_col, text_col)
