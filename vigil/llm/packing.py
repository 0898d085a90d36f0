"""Packing of tokenized documents into training sequences by minimum bin slack.

Documents are cut at multiples of the window, and the remainders are combined.
What fits together depends only on how many pieces of each length there are, at
most one count per length up to the window.  From these counts a bit set of
reachable sums finds, window by window, the lengths that fill it closest, and
each such pattern is used as often as the counts allow.  The pieces then take
their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.memo import received
from vigil.llm.tables import stored
from vigil.llm.tokenize import codec_of, read_vocabulary
from vigil.sources.tables import read_table

WINDOW = 4096
END_ID = 2  # closes every document
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to put into one window: the largest length left,
    and with it those that bring the sum closest to ``capacity``."""
    largest = max(counts)
    room = capacity - largest
    mask, reach, parts = (1 << room + 1) - 1, [1], []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length] - (length == largest), room // length), 1
        while left > 0 and not reach[-1] >> room:
            take = min(take, left)
            parts.append((length, take))
            reach.append((reach[-1] | reach[-1] << take * length) & mask)
            left, take = left - take, take * 2
    at, chosen = reach[-1].bit_length() - 1, Counter({largest: 1})
    for (length, take), before in zip(reversed(parts), reversed(reach[:-1])):
        if not before >> at & 1:
            chosen[length] += take
            at -= take * length
    return dict(chosen)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal windows as (length, first rank, end rank, pieces per window,
    first window, offset in the window).  ``counts``: pieces by length."""
    left, used, runs, window = dict(counts), Counter(), [], 0
    while left:
        pattern = closest_fill(left, capacity)
        times = min(left[length] // n for length, n in pattern.items())
        offset = 0
        for length, n in pattern.items():
            runs.append((length, used[length], used[length] + n * times, n, window, offset))
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
            offset += n * length
        window += times
    return runs


def cut(df: DataFrame, vocabulary: str, key: str, text: str, capacity: int) -> DataFrame:
    """The pieces of every document: where they start, their lengths and the CRC-32
    of their ids (little-endian 32-bit numbers)."""
    shared = codec_of(df.sparkSession, vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            encoded = received(shared).encode_all(t.as_py() for t in batch.column(1))
            for key_, found in zip(batch.column(0).to_pylist(), encoded):
                ids = memoryview(found.tobytes() + end)
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append((key_, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return df.select(F.col(key).cast("long"), F.col(text)).mapInArrow(pieces, PIECES)


def pack(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
         capacity: int = WINDOW) -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).

    Every document ends with ``END_ID``, so a null or empty text is one token.
    Rows that repeat a key are packed like any other.  Pieces of equal length are
    told apart by key, start and checksum; between equal ones the order is open."""
    pieces = stored(cut(df, vocabulary, key, text, capacity), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spark = df.sparkSession
    runs = spark.createDataFrame(plan(counts, capacity) or [(0,) * 6],
                                 "length long, low long, high long, n long, window long, base long")
    # A third of all pieces may have one length, so each length is ranked in shares.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own_share = F.pmod(F.xxhash64("id", "start"), F.lit(shares)).alias("share")
    before = (pieces.groupBy("length", own_share).agg(F.count("*").alias("before"))
              .withColumn("before", F.sum("before").over(Window.partitionBy("length").orderBy("share"))
                          - F.col("before")))
    order = Window.partitionBy("length", "share").orderBy("id", "start", "ids_crc32")
    ranked = (pieces.select("*", own_share).withColumn("rank", F.row_number().over(order) - 1)
              .join(before, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before")))
    # At most a few runs per length: a bounded table, whatever the documents.
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= low and rank < high")
    return placed.select(
        F.col("id").alias(key), "start", "length", "ids_crc32", "doc_tokens",
        F.expr("window + (rank - low) div n").alias("sequence_id"),
        F.expr("base + (rank - low) % n * length").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens."""
    return pack(read_table(spark, data_dir, "documents"), read_vocabulary())
