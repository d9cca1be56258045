"""Mixing sources of documents to target weights.

Each source's documents are spread over numbered blocks by a hash. A source gives as many
whole blocks as its target needs, some of them several times, and the documents of one
more block that close the gap. Which output shard gets how many blocks of each source is
drawn by a splitting tree: the quotas of all sources are dealt to two halves of the shards
by a multivariate hypergeometric draw, and so on down to single shards. Quotas stay exact,
and every shard is a random sample of the whole mix. A shard then takes its blocks from
the source's permuted list, no two shards the same entry, and shuffles its own rows. Large
shards are dealt to several tasks at random, so each task's rows are a sample of the mix too.

What passes through Spark's driver is one row a block, so its size depends on the number of
sources, not on that of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendmart.llm.storage import stored

BLOCKS = 256
N_SHARDS = 64
# A task writes about this many words of a shard, some 150 MB of text.
WORDS_A_TASK = 25_000_000
MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
DRAW_SCHEMA = T.StructType([
    T.StructField("_source", T.StringType()), T.StructField("_block", T.IntegerType()),
    T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
    T.StructField("whole", T.ArrayType(T.IntegerType())), T.StructField("part", T.IntegerType()),
    T.StructField("closing", T.ArrayType(T.IntegerType()))])


def cyclic_weight(position: int) -> float:
    """1, 2, 3, and again from 1."""
    return 1.0 + position % 3


def targets(sizes: list[int], weights: list[float], most_epochs: float = MOST_EPOCHS) -> list[float]:
    """Shares of the total size by weight. None exceeds ``most_epochs`` times its source's
    size; what is above goes to the others by weight, until none is above."""
    found, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if weights[i] * unit > most_epochs * sizes[i]}
        for i in above or free:
            found[i] = float(most_epochs * sizes[i]) if above else weights[i] * unit
        if not above:
            break
        left -= sum(found[i] for i in above)
        free -= above
    return found


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """A row for each shard: how many of each source's blocks it gets. Columns add up to
    ``quotas``, and shards get equal totals, give or take one a level of the tree."""
    if n_shards == 1:
        return quotas[None, :]
    half = n_shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // n_shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, n_shards - half, rng)])


def fill(sizes: dict[int, int], room: float, rng: np.random.Generator) -> tuple[list[int], float]:
    """Entries in random order, each taken if it still fits; and the room left."""
    taken = []
    for k in rng.permutation(sorted(sizes)).tolist():
        if sizes[k] <= room:
            taken.append(k)
            room -= sizes[k]
    return taken, room


def _smallest(sizes: dict[int, int], taken: list[int]) -> int | None:
    """The smallest entry that isn't taken."""
    return min(set(sizes) - set(taken), key=lambda k: (sizes[k], k), default=None)


@dataclass
class _Source:
    """A source's blocks with their sizes, and what the mix takes of them."""

    name: str | None
    blocks: dict[int, int] = field(default_factory=dict)
    target: float = 0.0
    epochs: int = 0
    taken: list[int] = field(default_factory=list)
    room: float = 0.0
    open: int | None = None
    closing: list[int] = field(default_factory=list)

    @property
    def size(self) -> int:
        return sum(self.blocks.values())


def _digit(level: int) -> Column:
    return F.pmod(F.shiftrightunsigned("_hash", 8 * level), F.lit(BLOCKS)).cast("int")


def _dealt(docs: DataFrame, weight: Callable[[int], float], seed: int, n_shards: int, id_col: str, text_col: str,
           source_col: str) -> tuple[DataFrame, int]:
    """The whole rows of ``docs`` as ``doc``, beside size, source_size, target and shards; and the
    words of all. In a struct, their columns can have any name."""
    spark, rng = docs.sparkSession, np.random.default_rng(seed)
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash"))
    sizes = stored(sized.select("source", "_hash", "size"), "document-sizes")
    found: dict[str | None, dict[int, int]] = {}
    for row in sizes.groupBy("source", _digit(0).alias("block")).agg(F.sum("size").alias("size")).collect():
        found.setdefault(row.source, {})[row.block] = row.size
    # Sorted, as rows arrive in any order and the draws must not depend on it.
    mixed = [_Source(name, dict(sorted(found[name].items()))) for name in sorted(found, key=lambda x: (x is None, x or ""))]
    for source, target in zip(mixed, targets([s.size for s in mixed], [weight(i) for i in range(len(mixed))])):
        source.target = target
        source.epochs = int(target // source.size) if source.size else 0
        source.taken, source.room = fill(source.blocks, target - source.epochs * source.size, rng)
        source.open = _smallest(source.blocks, source.taken)
    _close_gaps(sizes, mixed, rng)

    draws = [s.epochs * list(s.blocks) + [b for b in s.taken] + [s.open] * bool(s.closing) for s in mixed]
    dealt = split_quotas(np.array([len(d) for d in draws], np.int64), n_shards, rng) if mixed else np.zeros((0, 0))
    rows = []
    for k, source in enumerate(mixed):
        shards = rng.permutation(np.repeat(np.arange(n_shards), dealt[:, k])).tolist()
        once = dict(zip(source.taken + [source.open] * bool(source.closing), shards))
        again = shards[len(once):]
        for at, block in enumerate(source.blocks):
            rows.append((source.name, block, source.size, source.target, again[at::len(source.blocks)],
                         once.get(block), source.closing if block == source.open else None))
    plan = F.broadcast(spark.createDataFrame(rows, DRAW_SCHEMA))
    part = F.when(F.col("part").isNotNull() & (F.col("closing").isNull() | F.array_contains("closing", _digit(1))),
                  F.array("part")).otherwise(F.array().cast("array<int>"))
    met = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == _digit(0)))
    return met.select("doc", "size", "source_size", "target", F.concat("whole", part).alias("shards")), sum(s.size for s in mixed)


def assign_shards(docs: DataFrame, weight: Callable[[int], float] = cyclic_weight, seed: int = 1,
                  n_shards: int = N_SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """``docs`` with size (words), source_size, target, and shards: the output shards that
    get the document, one entry for each time it is taken.

    ``weight`` gives the weight of the source at a position, by code point, null last. The
    same seed gives the same mix. Documents without words have size 0 and are taken or
    not with their block; rows that repeat an id share its fate. An empty table gives none.
    Existing columns of the added names are replaced."""
    dealt, _ = _dealt(docs, weight, seed, n_shards, id_col, text_col, source_col)
    added = ["size", "source_size", "target", "shards"]
    return dealt.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in added), *added)


def _close_gaps(sizes: DataFrame, sources: list[_Source], rng: np.random.Generator) -> None:
    """Choose among the parts of each source's open block what still fits."""
    opened = [(s.name, s.open) for s in sources if s.open is not None]
    if not opened:
        return
    opened = F.broadcast(sizes.sparkSession.createDataFrame(opened, "_source string, _block int"))
    parts: dict[str | None, dict[int, int]] = {}
    for row in (sizes.join(opened, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == _digit(0)))
                .groupBy("source", _digit(1).alias("part")).agg(F.sum("size").alias("size")).collect()):
        parts.setdefault(row.source, {})[row.part] = row.size
    for source in sources:
        sizes_left = parts.get(source.name, {})
        source.closing, source.room = fill(sizes_left, source.room, rng)
        last = _smallest(sizes_left, source.closing)
        # A little over the target may be nearer to it than a little under.
        if last is not None and sizes_left[last] < 2 * source.room:
            source.closing.append(last)


def mix(docs: DataFrame, weight: Callable[[int], float] = cyclic_weight, seed: int = 1, n_shards: int = N_SHARDS,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, one row each time a document is taken, a
    shard's rows together and in random order."""
    dealt, words = _dealt(docs, weight, seed, n_shards, id_col, text_col, source_col)
    copies = dealt.select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc")[id_col], "copy")
    tasks = 1 + words // (n_shards * WORDS_A_TASK)
    task = F.col("shard") * tasks + F.pmod(order, F.lit(tasks))
    return copies.repartition(n_shards * tasks, task).sortWithinPartitions("shard", order).select("doc.*")
