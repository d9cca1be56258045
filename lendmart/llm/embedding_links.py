"""Near-duplicate vectors: an exact join by cosine, in cells around pivots.

On vectors of length 1, a cosine of at least c is a distance of at most r = sqrt(2 - 2c).
Each vector lives in the cell of its nearest pivot. It can only be linked to a vector in
another cell if it is within r of the plane between the two pivots (the triangle
inequality gives the weaker bound that its distances to them differ by 2r at most), so it
visits those cells, of each pair the one with the higher number. Then cells are
independent. A crowded cell is dealt out as pairs of chunks, so that no task's work grows
with the crowd.

The more dimensions the vectors fill evenly, the more cells each one visits; the join
saves work where vectors lie in clusters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.components import connected_components, merge_roots
from lendmart.llm.storage import stored

CHUNK = 4096
MOST_PIVOTS = 1024
# Single precision screens pairs; those this close to the limit or above are computed again.
SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _placed(pivots, radius):
    """Rows (vec_id, copies, embedding) to one row for each cell: home, or a visit."""
    def run(batches):
        centres = pivots.value
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        np.fill_diagonal(apart, 1.0)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column(2).to_pylist(), np.float64)
            near = _unit(vectors) @ centres.T
            home = near.argmax(axis=1)
            # For unit vectors: the distance to the plane between two pivots.
            gap = (near[np.arange(len(home)), home][:, None] - near) / apart[home]
            visits = (gap <= radius + 1e-9) & (np.arange(len(centres)) > home[:, None])
            visits[np.arange(len(home)), home] = True
            rows, cells = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.astype(np.int32)), pa.array(cells == home[rows]), *(c.take(pa.array(rows)) for c in batch.columns)],
                names=["cell", "at_home", "vec_id", "copies", "embedding"])

    return run


def _compared(limit):
    """Links within a pair of chunks: a cell's residents against residents or visitors."""
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        alone = right.empty and key[1] == key[2]
        right = left if alone else right
        none = pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
        if left.empty or right.empty:
            return none
        a, b = _unit(np.stack(left["embedding"])), _unit(np.stack(right["embedding"]))
        i, j = np.nonzero(a.astype(np.float32) @ b.astype(np.float32).T >= limit - SLACK)
        if alone:
            i, j = i[i < j], j[i < j]
        true = np.concatenate([(a[i[k:k + 100_000]] * b[j[k:k + 100_000]]).sum(axis=1) >= limit
                               for k in range(0, len(i), 100_000)] or [np.zeros(0, bool)])
        i, j = i[true], j[true]
        ids = left["vec_id"].to_numpy() if alone else np.concatenate([left["vec_id"], right["vec_id"]])
        copies = left["copies"].to_numpy() if alone else np.concatenate([left["copies"], right["copies"]])
        j = j if alone else j + len(left)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = np.arange(len(ids))
        merge_roots(root, i, j)
        linked = links > 0
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

    return run


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                    n_pivots: int | None = None, seed: int = 1) -> DataFrame:
    """One row per vector: id, n_links (how many others it is linked to directly),
    component_id (the smallest id that links lead to, its own included), and kept, true
    for the one row that stands for its component.

    Vectors that are null, zero, or hold null or non-finite components are linked to none;
    so are rows with a null id, whose component is null. Equal vectors are compared once
    and count as many links as they have copies; a repeated id counts as another vector.
    Vectors of different lengths are an error. Pivots are a random sample of the vectors,
    by default one for every 4,096 up to MOST_PIVOTS; results don't depend on them."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    can_link = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = rows.where(can_link)
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    classes = classes.select("vec_id", "copies", "embedding")
    n = classes.count()
    sample = classes.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(n_pivots or min(MOST_PIVOTS, 1 + n // CHUNK)).collect()
    if not sample:
        links = spark.createDataFrame([], "vec_id long, links long, root long")
    else:
        pivots = spark.sparkContext.broadcast(_unit(np.array([r.embedding for r in sample])))
        radius = math.sqrt(2 - 2 * min_cosine)
        placed = stored(classes.mapInArrow(_placed(pivots, radius), "cell int, at_home boolean, vec_id long, copies long, embedding array<float>"), "cells")
        links = stored(_chunk_pairs(placed).groupBy("cell", "one", "other").applyInPandas(
            _compared(min_cosine), "vec_id long, links long, root long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    found = classes.join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"))
    joined = usable.join(found, "embedding").select("vec_id", "n_links", "component_id")
    others = rows.where(~can_link).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(others).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _chunk_pairs(placed: DataFrame) -> DataFrame:
    """Rows dealt out to pairs of chunks of their cell: (cell, one, other). Chunk numbers of
    residents count from 0, those of visitors down from -1."""
    sizes = F.broadcast(placed.groupBy("cell").agg(
        F.ceil(F.count_if("at_home") / CHUNK).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("at_home")) / CHUNK).cast("int").alias("visits")))
    at = F.pmod(F.xxhash64("vec_id"), F.when(F.col("at_home"), F.col("homes")).otherwise(F.greatest("visits", F.lit(1)))).cast("int")
    numbered = placed.join(sizes, "cell").withColumn("chunk", at)
    pair = lambda one, other, side: F.struct(one.alias("one"), other.alias("other"), side.alias("side"))
    chunks = F.sequence(F.lit(0), F.greatest("homes", F.lit(1)) - 1)
    own = F.transform(chunks, lambda k: pair(F.least(k, F.col("chunk")), F.greatest(k, F.col("chunk")),
                                             (k < F.col("chunk")).cast("int")))
    guests = F.when(F.col("visits") > 0, F.transform(F.sequence(F.lit(1), F.greatest("visits", F.lit(1))), lambda k: pair(
        F.col("chunk"), -k, F.lit(0))))
    visiting = F.transform(chunks, lambda k: pair(k, -F.col("chunk") - 1, F.lit(1)))
    pairs = F.when(F.col("at_home"), F.concat(own, F.coalesce(guests, F.array_except(own, own)))).otherwise(visiting)
    return numbered.select("cell", F.explode(pairs).alias("pair"), "vec_id", "copies", "embedding").select(
        "cell", "pair.*", "vec_id", "copies", "embedding")
