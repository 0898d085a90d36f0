"""Near-duplicate documents by the Jaccard similarity of their word shingles,
found with a chosen-path join.

A document is the set of its runs of ``SHINGLE`` words.  The join splits the
documents recursively: at each node it samples a few of a set's min-wise hashed
shingles, and sets that share one go into the same child.  Small buckets are
compared pair by pair with exact similarities; large ones are split further as
long as that makes them smaller.  Several runs with other samples follow, as many
as the target recall needs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.matrices import smallest_reached
from vigil.llm.memo import Memo
from vigil.llm.tables import groups, linked_groups, look_up, stored
from vigil.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9999   # share of pairs at the threshold that the runs together meet
CHILDREN = 2      # sampled shingles per node and set
COORDINATES = 32  # min-wise hashes kept of a set
SMALL = 256       # buckets up to this size are compared at once
DEPTH = 6         # levels of splitting
TILE = 1024       # documents of one bucket that one comparison holds, at most twice

_ODD = np.random.default_rng(7).integers(1, 1 << 63, 2 * COORDINATES + SHINGLE, np.uint64) | np.uint64(1)


def _word(chunk: str) -> bytes:
    """An 8-byte hash of the letters and digits of ``chunk``, nothing if it has none."""
    word = chunk.lower()
    if not word.isalnum():
        word = "".join(filter(str.isalnum, word))
    return hashlib.blake2b(word.encode(), digest_size=8).digest() if word else b""


_words = Memo(_word, 200_000)


def words_of(text: str | None) -> bytes:
    """The hashes of a text's words, eight bytes each."""
    return b"".join(map(_words.__getitem__, (text or "").split()))


def shingles(words: bytes) -> np.ndarray:
    """The set of hashed shingles, ascending; a text of fewer words has one."""
    w = np.frombuffer(words, "<u8")
    n = min(SHINGLE, len(w))
    if not n:
        return np.empty(0, np.uint64)
    at = len(w) - n + 1
    mixed = sum((w[j:j + at] * _ODD[j] for j in range(n)), np.zeros(at, np.uint64))
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _ODD[SHINGLE - 1] >> np.uint64(32))


def minima(found: np.ndarray) -> np.ndarray:
    """``COORDINATES`` min-wise hashes of a shingle set."""
    a, b = _ODD[SHINGLE:SHINGLE + COORDINATES, None], _ODD[-COORDINATES:, None]
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(found), 2048):
        low = np.minimum(low, (found[None, part:part + 2048] * a + b).min(1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, lows = [], []
        for text in batch.column(1).to_pylist():
            words = words_of(text)
            keys.append(hashlib.blake2b(words, digest_size=16).hexdigest())
            lows.append(minima(shingles(words)) if words else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.string()), pa.array(lows, pa.list_(pa.int32()))],
            ["id", "copy", "minima"])


def _runs(recall: float, threshold: float) -> int:
    """Runs needed for a pair at ``threshold`` to share a first child."""
    return math.ceil(math.log(1 - recall) / (CHILDREN * math.log(1 - threshold)))


def _buckets(sketches: DataFrame, runs: int) -> DataFrame:
    """``id`` and ``bucket`` (long) of all buckets with at least two sets."""
    first = F.array(*[F.xxhash64(F.lit(k), F.col("minima")[k]) for k in range(runs * CHILDREN)])
    members = sketches.select("id", F.explode(F.array_distinct(first)).alias("bucket"),
                              F.lit(None).cast("long").alias("above"))
    found = None
    for depth in range(DEPTH):
        members = stored(members, "members")
        sizes = (members.groupBy("bucket", "above").agg(F.count("*").alias("size"))
                 .where("size > 1"))
        # A child with most of its parent's sets holds sets that are alike:
        # splitting it again would only repeat them.
        alike = F.coalesce(F.col("size") * 2 > F.col("above"), F.lit(False))
        done = (F.col("size") <= SMALL) | alike | F.lit(depth == DEPTH - 1)
        sizes = stored(sizes.select("bucket", "size", done.alias("done")), "sizes")
        leaves = look_up(members.select("id", "bucket"), "bucket",
                         sizes.where("done").select("bucket", F.lit(True).alias("here")))
        leaves = leaves.where("here").select("id", "bucket")
        found = leaves if found is None else found.unionByName(leaves)
        open_ = sizes.where("not done").select("bucket", F.col("size").alias("above"))
        if open_.isEmpty():
            break
        large = look_up(members.select("id", "bucket"), "bucket", open_).where("above is not null")
        at = F.pmod(F.xxhash64("bucket"), F.lit(COORDINATES)).cast("int")
        pick = [F.expr("minima")[F.pmod(at + 1 + j * (COORDINATES // CHILDREN - 1), F.lit(COORDINATES))]
                for j in range(CHILDREN)]
        members = large.join(sketches.select("id", "minima"), "id").select(
            "id", F.explode(F.array(*[F.xxhash64("bucket", F.lit(j), p) for j, p in enumerate(pick)]))
            .alias("bucket"), "above")
    return found.distinct()


def _shared(owner: np.ndarray, value: np.ndarray, m: int) -> np.ndarray:
    """How many values each pair of ``m`` owners shares, as an m x m matrix.

    Values that many owners have go through matrix products, a few thousand at a
    time; the rest is counted pair by pair along the sorted values."""
    order = np.lexsort((owner, value))
    owner, value = owner[order], value[order]
    starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    counts = np.diff(np.r_[starts, len(value)])
    each, few = np.repeat(counts, counts), 16
    out = np.zeros(m * m, np.float32)
    column = np.cumsum(np.r_[0, (counts > few)[:-1]])
    column, often = np.repeat(column, counts), each > few
    rows, column = owner[often], column[often]
    shared = np.zeros((m, m), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = (column >= low) & (column < low + 4096)
        block = np.zeros((m, 4096), np.float32)
        block[rows[here], column[here] - low] = 1
        shared += block @ block.T
    rare = (each > 1) & ~often
    owner, value = owner[rare], value[rare]
    for step in range(1, few):
        same = np.flatnonzero(value[step:] == value[:-step])
        if not len(same):
            break
        out += np.bincount(owner[same] * m + owner[same + step], minlength=m * m)
    out = out.reshape(m, m)
    return shared + out + out.T


def _compare(rows: dict[str, list], bucket: int, cross: bool, threshold: float):
    """Links within one bucket's tile, or across two: (id, links, root) of those
    that have any.  A pair that shares several buckets counts in the smallest."""
    # A repeated row follows the first and adds nothing.
    new = [k for k in range(len(rows["id"])) if not k or (rows["id"][k], rows["found"][k])
           != (rows["id"][k - 1], rows["found"][k - 1])]
    rows = {name: [column[k] for k in new] for name, column in rows.items()}
    sets = [np.frombuffer(s, "<u4") for s in rows["found"]]
    sizes, m = np.array([len(s) for s in sets]), len(sets)
    if m < 2 or (cross and len({*rows["side"]}) < 2):
        return
    ids, copies = np.array(rows["id"]), np.array(rows["copies"])
    if m == 2:
        common = np.intersect1d(*sets, assume_unique=True).size
        shared = np.array([[0, common], [common, 0]], np.float32)
    else:
        shared = _shared(np.repeat(np.arange(m), sizes), np.concatenate(sets), m)
    links = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
    links &= ids[:, None] != ids[None, :]
    if cross:
        side = np.array(rows["side"])
        links &= side[:, None] != side[None, :]
    if not links.any():
        return
    any_ = np.flatnonzero(links.any(1))
    links, ids, copies = links[np.ix_(any_, any_)], ids[any_], copies[any_]
    before = [(k, b) for k, i in enumerate(any_) for b in rows["buckets"][i] if b < bucket]
    counted = links
    if before:
        k, b = np.array(before).T
        met = _shared(k, b, len(any_))
        counted = links & (met < 0.5)
    yield from zip(ids.tolist(), (counted @ copies).tolist(),
                   smallest_reached(links, ids, ids)[0].tolist())


def _compare_all(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (bucket, first, second), rows in groups(batches, ["bucket", "tile_a", "tile_b"]):
            if rows.num_rows > 1:
                out.extend(_compare(rows.to_pydict(), bucket, first != second, threshold))
            if len(out) > 10_000:
                yield _table(out)
                out.clear()
        yield _table(out)
    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "root"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts in the first column by their shingle sets."""
    for batch in batches:
        sets = [shingles(words_of(t)).astype("<u4").tobytes() for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *batch.columns[1:]],
                                         ["found", *batch.schema.names[1:]])


def _links(rows: DataFrame, copies: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``links`` and ``root`` per document and comparison that linked it."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    tiles = stored(look_up(buckets, "bucket", sizes).select(
        "id", "bucket", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")), "tiles")
    wanted = (tiles.groupBy("id").agg(F.collect_list(F.struct("bucket", "tiles")).alias("buckets"))
              .join(copies.select(F.col("first").alias("id"), "copies"), "id"))
    sets = rows.join(wanted, "id").select("text", "id", "copies", "buckets").mapInArrow(
        _sets, "found binary, id long, copies long, buckets array<struct<bucket:long,tiles:int>>")
    own = F.pmod(F.xxhash64("id"), F.col("b.tiles")).cast("int")
    dealt = (sets.select("*", F.explode("buckets").alias("b"))
             .select("found", "id", "copies", "buckets.bucket", "b", own.alias("side"))
             .select("found", "id", "copies", F.col("bucket").alias("buckets"), F.col("b.bucket").alias("bucket"),
                     "side", F.explode(F.sequence(F.lit(0), F.col("b.tiles") - 1)).alias("other"))
             .select("found", "id", "copies", "buckets", "bucket", "side",
                     F.least("side", "other").alias("tile_a"), F.greatest("side", "other").alias("tile_b")))
    place = ["bucket", "tile_a", "tile_b"]
    return (dealt.repartition(*place).sortWithinPartitions(*place, "id")
            .mapInArrow(_compare_all(threshold), "id long, links long, root long"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per row of ``df``: ``key``, ``class_id`` (the smallest key it is
    linked with, directly or through others; itself if none), ``n_links`` (rows
    directly linked) and ``copy_of`` (the smallest key with the same words).

    Two rows are linked if the Jaccard similarity of their shingle sets is at
    least ``threshold``.  Case and punctuation don't count.  Rows with the same
    words are linked, also those without any (null or empty texts); they are
    compared with the rest only once.  Keys must be integers.  Rows with a null
    key are left out; rows that repeat a key are taken as texts of one document."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketches = stored(rows.mapInArrow(_sketch, "id long, copy string, minima array<int>"), "sketches")
    copies = stored(sketches.groupBy("copy").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.min("minima").alias("minima")), "copies")
    # One row stands for all with the same words: the first by id.
    distinct = copies.where("minima is not null").select(F.col("first").alias("id"), "minima")
    links = stored(_links(rows, copies, _buckets(distinct, _runs(recall, threshold)), threshold), "links")
    groups = linked_groups(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (copies.join(counts.withColumnRenamed("id", "first"), "first", "left")
               .join(groups.withColumnRenamed("id", "first"), "first", "left")
               .select("copy", F.col("first").alias("copy_of"),
                       F.coalesce("component", "first").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = look_up(sketches.select("id", "copy"), "copy", classes)
    return found.select(F.col("id").alias(key), "class_id", "n_links", "copy_of")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
