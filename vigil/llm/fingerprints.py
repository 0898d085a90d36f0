"""Document fingerprints from closed syncmers, as Spark expressions only.

Of every ``K`` successive characters the run is chosen if the smallest of its inner
runs of ``S`` characters, by hash, is the first or the last one.  The choice looks at
nothing but the run itself, so texts that share a passage choose the same anchors
in it, wherever it stands.  A fingerprint holds the smallest hashes of the chosen
runs; the share that two fingerprints have in common estimates that of the runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.sources.tables import read_table

K = 12       # characters in a run
S = 8        # characters in an inner run
SIZE = 64    # hashes in a fingerprint; all of a text with fewer
ROWS_PER_RANGE = 5000
WIDTH = 4    # bytes of a character in UTF-32


def characters(text: Column) -> Column:
    """A text's characters, four bytes each, so that any run is found at once.  White
    space of any length and kind counts as one space."""
    return F.encode(F.regexp_replace(text, r"[\t\n\x0B\f\r]\s*| \s+", " "), "UTF-32")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once.  A binary column would be copied
    whole at each look."""
    return F.transform(F.array(value), use)[0]


def _hash(chars: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.substring(chars, at * WIDTH + 1, F.lit(size * WIDTH)))


def inner_hashes(chars: str) -> Column:
    """The hashes of all runs of ``S`` characters, in order; none for texts shorter than ``K``."""
    c, size = F.col(chars), S * WIDTH
    places = F.sequence(F.lit(1), F.octet_length(c) - size + 1, F.lit(WIDTH))
    hashes = _bound(c, lambda b: F.transform(places, lambda at: F.xxhash64(F.substring(b, at, F.lit(size)))))
    return F.when(F.octet_length(c) >= K * WIDTH, hashes).otherwise(F.array().cast("array<long>"))


def anchors(chars: str, inner: str) -> Column:
    """``at`` (number of the first character) and ``hash`` of each chosen run.

    ``chars`` and ``inner`` name columns of characters and of their inner hashes.  A
    text without a chosen run has one: itself.  An empty text has none."""
    c, last = F.col(chars), K - S

    def chosen(h: Column) -> Column:
        ends = lambda i: F.least(F.get(h, i), F.get(h, i + last)) <= F.least(*[F.get(h, i + j) for j in range(1, last)])
        return F.when(F.size(h) > 0, F.filter(F.sequence(F.lit(0), F.size(h) - 1 - last), ends)).otherwise(F.array().cast("array<int>"))
    # Named only once, the inner hashes are used as they are made and not stored as a column first.
    starts = _bound(F.col(inner), chosen)
    runs = _bound(c, lambda b: F.transform(starts, lambda i: F.struct(i.alias("at"), _hash(b, i, K).alias("hash"))))
    whole = F.filter(F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(c).alias("hash"))), lambda _: F.octet_length(c) > 0)
    return _bound(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(whole))


def fingerprint(anchors_: Column) -> Column:
    """The ``SIZE`` smallest distinct hashes of the anchors, 32 bits each, ascending."""
    hashes = F.transform(anchors_, lambda a: F.shiftrightunsigned(a["hash"], 32))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common runs of two fingerprints: 1 for equal ones, two
    empty ones included, and 0 if only one is empty."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def with_next(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add the next row's ``value`` by ascending ``key`` as ``out``; the first row
    follows the last.  Rows with equal keys are ordered by their values.

    Keys are dealt into ranges that end with a copy of the next range's first rows,
    so that each row's successor lies in its own range and one shuffle suffices."""
    rows = df.select(F.col(key), F.col(value))
    stats = rows.agg(F.count("*").alias("n"), F.min(key).alias("first")).first()
    ranges = max(1, stats.n // ROWS_PER_RANGE)
    bounds = []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        bounds = sorted({b for b in rows.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0]
                         if b > stats["first"]})
    starts = F.array(*[F.lit(b) for b in bounds]).cast("array<long>")
    own = F.size(F.filter(starts, lambda b: b <= F.col(key)))
    # The first row of a range closes the one before it, that of all rows the last.
    before = (F.when(F.col(key) == F.lit(stats["first"]), F.lit(len(bounds)))
              .when(F.array_contains(starts, F.col(key)), own - 1))
    places = F.array(F.struct(own.alias("range"), F.lit(0).alias("late")),
                     F.struct(before.alias("range"), F.lit(1).alias("late")))
    dealt = (rows.select("*", F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("p"))
             .select(key, value, "p.range", "p.late"))
    order = Window.partitionBy("range").orderBy("late", key, value)
    return (dealt.withColumn(out, F.lead(value).over(order)).where("late = 0").drop("range", "late"))


def written(fingerprint_: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(fingerprint_, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` (array<long>); a null text has an empty one.

    The steps are columns of their own, or each use would repeat them."""
    return (df.withColumn("_chars", characters(F.coalesce(F.col(text), F.lit(""))))
            .withColumn("_inner", inner_hashes("_chars")).withColumn("_anchors", anchors("_chars", "_inner"))
            .withColumn(out, fingerprint(F.col("_anchors"))).drop("_chars", "_inner", "_anchors"))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every document is to the next one, and to itself after its second
    half gave way to the beginning of the next."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = with_fingerprint(texts).select("doc_id", F.struct("text", "fingerprint").alias("own"))
    size = F.char_length("own.text")
    edited = F.expr("concat(left(own.text, char_length(own.text) - char_length(own.text) div 2), "
                    "left(next.text, char_length(own.text) div 2))")
    rows = with_next(own, "doc_id", "own", "next").select(
        "doc_id", size.cast("long").alias("n_chars"), F.col("own.fingerprint").alias("a"),
        F.col("next.fingerprint").alias("b"), edited.alias("edited"))
    rows = with_fingerprint(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "e")
    return rows.select("doc_id", "n_chars", "edited_sha256", written(F.col("a")).alias("fingerprint"),
                       written(F.col("e")).alias("edited_fingerprint"),
                       likeness(F.col("a"), F.col("e")).alias("near_edited"),
                       likeness(F.col("a"), F.col("b")).alias("near_next"))
