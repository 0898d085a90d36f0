"""Near-duplicate vectors by cosine, from products of 8-bit tiles.

Vectors are scaled to length 1 and rounded to 8-bit components.  What the rounding
takes from a vector is known exactly, and with it how far the cosine of two rounded
vectors may be off.  Pairs that the bound settles need nothing more; only the rest
are computed again in double precision.  Tiles are compared in tasks of their own,
which return sums and links of each vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.matrices import smallest_reached
from vigil.llm.tables import groups, linked_groups, look_up, stored
from vigil.sources.tables import read_table

THRESHOLD = 0.95
TILE = 2048  # vectors in a tile, about


class Tile:
    """Unit vectors, their 8-bit form, its scale and the length of what it lacks."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(1) / 127
        self.small = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.small * self.scale[:, None], axis=1)


def linked(a: Tile, b: Tile, threshold: float) -> np.ndarray:
    """Which rows of two tiles have a cosine of at least ``threshold``."""
    near = a.small.astype(np.float32) @ b.small.astype(np.float32).T
    # What single precision may lose of the sums.
    margin = 1e-6 + a.small.shape[1] * 2.0 ** -24
    # |xy - x'y'| <= |x - x'| |y'| + |x| |y - y'|.  The second tile's largest error and
    # scale give each row one limit, which leaves few pairs to look at singly.
    worst = b.error.max()
    floor = threshold - (a.error * (1 + worst) + worst + margin)
    limit = floor / (a.scale * np.where(floor > 0, b.scale.max(), b.scale.min()))
    i, j = np.nonzero(near >= limit.astype(np.float32)[:, None])
    links = np.zeros(near.shape, bool)
    for part in range(0, len(i), 100_000):
        p, q = i[part:part + 100_000], j[part:part + 100_000]
        cosine = near[p, q] * a.scale[p] * b.scale[q]
        bound = a.error[p] * (1 + b.error[q]) + b.error[q] + margin
        found = cosine - bound >= threshold
        unsure = np.flatnonzero((cosine + bound >= threshold) & ~found)
        found[unsure] = np.einsum("ij,ij->i", a.unit[p[unsure]], b.unit[q[unsure]]) >= threshold
        links[p, q] = found
    return links


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first, second), rows in groups(batches, ["size", "tile_a", "tile_b"]):
            side = rows["side"].to_numpy()
            part = [np.flatnonzero(side == t) for t in sorted({first, second})]
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if not all(map(len, part)):
                continue
            tiles = [Tile(vectors[p]) for p in part]
            links = linked(tiles[0], tiles[-1], threshold)
            if first == second:
                np.fill_diagonal(links, False)
            x, y = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
            if not len(x):
                continue
            links, p, q = links[np.ix_(x, y)], part[0][x], part[-1][y]
            roots = smallest_reached(links, ids[p], ids[q])
            out = [(ids[p], links @ copies[q], roots[0])]
            if first != second:
                out.append((ids[q], copies[p] @ links, roots[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["id", "links", "root"])
    return run


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links`` (other rows with a cosine of at
    least ``threshold``), ``component_id`` (the smallest key reachable by links, itself
    included) and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths with each other.  Equal vectors are
    compared with the rest only once.  Keys are integers; rows with a null key are left
    out."""
    v = F.col("v")
    sound = F.size(v) > 0
    sound &= F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists(v, lambda x: x != 0)
    rows = stored(df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
                  .where("id is not null").withColumn("sound", F.coalesce(sound, F.lit(False)))
                  .select("id", "sound", F.when(F.col("sound"), F.sha2(F.to_json("v"), 256)).alias("same"), "v"), "vectors")
    distinct = stored(rows.where("sound").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("vector")), "distinct")
    tiles = max(1, -(-distinct.count() // TILE))
    side = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    dealt = (distinct.select("id", "copies", "vector", F.size("vector").alias("size"), side.alias("side"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .select("id", "copies", "vector", "size", "side", F.least("side", "other").alias("tile_a"),
                     F.greatest("side", "other").alias("tile_b")))
    place = ["size", "tile_a", "tile_b"]
    links = stored(dealt.repartition(*place).sortWithinPartitions(*place)
                   .mapInArrow(_compare(threshold), "id long, links long, root long"), "links")
    found = linked_groups(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("same", "id", "copies")
               .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(found, "id", "left")
               .select("same", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    slim = rows.select("id", "same")
    out = look_up(slim.where("same is not null"), "same", classes).unionByName(
        slim.where("same is null").withColumns({"component": F.col("id"), "links": F.lit(0).cast("long")}))
    return out.select(F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      (F.col("id") == F.col("component")).alias("kept"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the rows of ``embeddings`` whose cosine is at least ``THRESHOLD``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
