"""Written intermediate tables, lookups that survive hot keys, and groups of
linked rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import scratch_path

# A key is hot if it has more than this share of all rows, so at most
# 1 / HOT_SHARE keys are, whatever the table.
HOT_SHARE = 0.002


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back, so
    that a lost executor costs a reread instead of the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, key: str, table: DataFrame, total: int | None = None) -> DataFrame:
    """Left join ``rows`` with ``table``, which has each ``key`` once.

    Rows of hot keys would meet in one task, so the few hot keys' values are
    broadcast (at most ``1 / HOT_SHARE`` rows) and only the rest is shuffled.
    ``rows`` is read three times and should be a written table."""
    total = rows.count() if total is None else total
    hot = (rows.groupBy(key).count().where(F.col("count") > F.lit(max(1000.0, total * HOT_SHARE)))
           .select(key))
    keys = [r[0] for r in hot.collect() if r[0] is not None]
    if not keys:
        return rows.join(table, key, "left")
    is_hot = F.coalesce(F.col(key).isin(keys), F.lit(False))
    return (rows.where(is_hot).join(F.broadcast(table.where(F.col(key).isin(keys))), key, "left")
            .unionByName(rows.where(~is_hot).join(table, key, "left")))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``: long): ``id`` and
    ``component``, the smallest id reachable, for every id with an edge.

    Each round points every id to its smallest neighbour and replaces the ends of
    each edge by what they point to, until no edge is left; the pointers of all rounds
    are then followed in turn."""
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps = []
    while (total := edges.count()):
        pointers = stored(both(edges).groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "pointers")
        for _ in steps:  # later rounds point ahead further, or long chains would take long
            ahead = pointers.select(F.col("a").alias("to"), F.col("to").alias("next"))
            pointers = stored(look_up(pointers, "to", ahead).select("a", F.coalesce("next", "to").alias("to")), "pointers")
        steps.append(pointers)
        moved = look_up(edges, "a", pointers, total).select(F.col("to").alias("c"), "b")
        moved = look_up(stored(moved, "moved"), "b", pointers.withColumnRenamed("a", "b"), total)
        edges = stored(moved.select(F.col("c").alias("a"), F.col("to").alias("b"))
                       .where("a <> b").distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for pointers in steps[1:]:
        found = stored(found, "groups")
        found = look_up(found, "component", pointers.withColumnRenamed("a", "component"))
        found = found.select("id", F.coalesce("to", "component").alias("component"))
    return found


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Each run of rows with equal ``keys`` (numbers or strings) in sorted batches, as
    (key, table).  One run is held at a time."""
    key, held = None, []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], 0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), n]):
            own = tuple(v[start] for v in values)
            if own != key:
                if held:
                    yield key, pa.Table.from_batches(held)
                key, held = own, []
            held.append(batch.slice(start, stop - start))
    if held:
        yield key, pa.Table.from_batches(held)
