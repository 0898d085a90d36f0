"""Collocations by set-oriented mining of word occurrences.

The occurrences of all words are written once, in the order of their places, with
all places of a piece on one line.  Each round joins the occurrences of phrases with
those one place further on in the same piece, which gives the phrases that are one
word longer.  These are counted by phrase, and before the next round only occurrences
of frequent phrases are kept.  As a line is a whole piece, the joins run along sorted
arrays and only the counts are shuffled.

Which phrases are frequent reaches the tasks as a bit map of fixed size.  Where two
phrases share a bit, an occurrence too many is joined and counted, which costs time
but changes nothing: phrases are frequent by their full counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.tables import stored
from vigil.sources.tables import read_table

LONGEST, LEAST, INSIDE, TOP = 3, 10, 50, 2000
UNKNOWN = "und"  # the language of rows without one
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = ".,;:!?\n\v\f\r"  # characters that end a piece
PORTION = 400_000  # words that a task joins and counts at once
BITS = 27  # the bit map has 2 ** BITS bits, 16 MB


def occurrences(df: DataFrame, text: str, lang: str) -> DataFrame:
    """One row per text with words: ``lang``, the ``words`` in order, one piece a line, and
    their number."""
    words = F.translate(F.col(text), LETTERS + ENDS + "\t", LETTERS.lower() + "\n" * len(ENDS) + " ")
    for run, one in ((" {2,}", " "), (" ?\n[ \n]*", "\n")):
        words = F.regexp_replace(words, run, one)
    found = df.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                      F.btrim(words, F.lit(" \n")).alias("words")).where("words <> ''")
    gaps = F.char_length("words") - F.char_length(F.translate("words", " \n", ""))
    return found.withColumn("n", gaps.cast("long") + 1)


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, map(str.encode, words.to_pylist())), np.uint64, len(words))


def bit_of(hashes: list[np.ndarray]) -> np.ndarray:
    """The place in the bit map of phrases, from the hashes of their words in order."""
    mixed = reduce(lambda h, word: (h + word) * np.uint64(0x9E3779B97F4A7C15), hashes, np.uint64(1))
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def bit_map(phrases: DataFrame, length: int) -> np.ndarray:
    """The bits of all ``phrases`` as bytes.  At most 2 ** (BITS - 6) numbers reach the
    driver, whatever the phrases."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column(0), " ").flatten()
            hashes = word_hashes(words).reshape(-1, length).T
            yield pa.RecordBatch.from_arrays([pa.array(bit_of([*hashes]))], ["bit"])
    marks = phrases.select("phrase").mapInArrow(places, "bit long").groupBy(F.expr("bit div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    found = np.zeros(1 << BITS - 6, np.int64)
    found[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return found.view(np.uint8)


def portions(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The rows in portions of about ``words`` words; a longer text stays whole."""
    for batch in batches:
        total = np.cumsum(batch.column("n").to_numpy())
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + words, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def longer_phrases(portion: pa.RecordBatch, length: int, frequent: Callable) -> pa.Table:
    """The phrases of ``length`` words in a portion with their counts: occurrences of
    frequent phrases joined with those one place further on in the same piece."""
    texts, lines = portion.column("lang").dictionary_encode(), pc.split_pattern(portion.column("words"), "\n")
    pieces, text_of = pc.split_pattern(lines.flatten(), " "), pc.list_parent_indices(lines).to_numpy()
    sizes = pc.list_value_length(pieces).to_numpy().astype(np.int64)
    words = pieces.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    piece_end = np.repeat(np.cumsum(sizes), sizes)
    place = np.flatnonzero(np.arange(len(codes)) + length <= piece_end)
    if length > 1:
        hashes = word_hashes(words.dictionary)[codes]
        kept = frequent(bit_of([hashes[i:len(hashes) - length + 2 + i] for i in range(length - 1)]))
        place = place[kept[place] & kept[place + 1]]
    lang = np.repeat(texts.indices.to_numpy()[text_of], sizes)[place]
    table = pa.table([lang, *(codes[place + i] for i in range(length))], ["lang", *map(str, range(length))])
    counts = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")])
    phrase = pc.binary_join_element_wise(*(words.dictionary.take(counts[str(i)].combine_chunks())
                                           for i in range(length)), " ")
    return pa.table([texts.dictionary.take(counts["lang"].combine_chunks()), phrase, counts["count_all"]],
                    ["lang", "phrase", "n"])


def count_phrases(found: DataFrame, length: int, shorter: DataFrame | None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all phrases of ``length`` words whose parts are
    among the frequent ``shorter`` ones."""
    bits = found.sparkSession.sparkContext.broadcast(bit_map(shorter, length - 1)) if length > 1 else None
    frequent = lambda places: bits.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches, PORTION):
            yield from longer_phrases(portion, length, frequent).to_batches(max_chunksize=100_000)
    counts = found.mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def part(start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def with_score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of each candidate's weakest cut.  Products are
    decimals of 38 digits, which hold them exactly."""
    words = F.size(F.split("phrase", " "))
    cuts = (candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"))
            .withColumns({"left": part(1, F.col("cut")), "right": part(F.col("cut") + 1, words)}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("1000000 * cast(a as decimal(19, 0)) * a div (cast(l as decimal(19, 0)) * r)").cast("long")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*").drop("cut")


def not_inside(candidates: DataFrame, share: int) -> DataFrame:
    """Candidates without those that a longer one holds in at least ``share`` percent of
    their occurrences."""
    words = F.size(F.split("phrase", " "))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), words - 1), lambda size: F.transform(
        F.sequence(F.lit(1), words - size + 1), lambda start: part(start, size))))
    longest = (candidates.where(words > 2).select("lang", "a", F.explode(spans).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (candidates.join(longest, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer"))


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language whose words come
    together far more often than apart.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (occurrences, at least ``least``), ``l``
    and ``r`` (those of the parts at the weakest cut), ``n`` (words of the language) and
    ``score`` (a million times a * a / (l * r)).  A null language is ``und``; null and empty
    texts have no words; repeated rows count each time.  Ties are settled by ``a``, then by
    phrase."""
    found = stored(occurrences(df, text, lang), "occurrences")
    counts, shorter = [], None
    for length in range(1, longest + 1):
        shorter = stored(count_phrases(found, length, shorter).where(F.col("n") >= least), f"phrases_{length}")
        counts.append(shorter)
    candidates = reduce(DataFrame.unionByName, counts[1:]).withColumnRenamed("n", "a")
    scored = with_score(not_inside(candidates, inside), reduce(DataFrame.unionByName, counts))
    # Most phrases may belong to one language, so its best are first found in shares.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = F.pmod(F.xxhash64("phrase"), F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = scored.withColumn("share", shares)
    for by in (["lang", "share"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    sizes = found.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))


# The same result in SQL (DuckDB dialect) over the view ``documents``.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, row_number() OVER () AS id,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces),
phrases AS MATERIALIZED (
  SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*) AS n
  FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM words, (SELECT unnest([1, 2, 3]) AS k)) GROUP BY ALL),
cuts AS (
  SELECT *, array_to_string(string_split(phrase, ' ')[:c], ' ') AS first_part,
         array_to_string(string_split(phrase, ' ')[c + 1:], ' ') AS last_part
  FROM (SELECT lang, phrase, k, n AS a, unnest(range(1, k)) AS c FROM phrases WHERE n >= 10)),
scored AS (
  SELECT cuts.*, f.n AS l, g.n AS r, (1000000 * a::HUGEINT * a // (f.n::HUGEINT * g.n))::BIGINT AS score
  FROM cuts JOIN phrases f ON f.lang = cuts.lang AND f.phrase = first_part
  JOIN phrases g ON g.lang = cuts.lang AND g.phrase = last_part
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, c) = 1),
longer AS (
  SELECT lang, phrase, max(n) AS n
  FROM (SELECT lang, n, unnest([array_to_string(string_split(phrase, ' ')[:2], ' '),
                                array_to_string(string_split(phrase, ' ')[2:], ' ')]) AS phrase
        FROM phrases WHERE k = 3 AND n >= 10) GROUP BY ALL),
kept AS (SELECT scored.* FROM scored LEFT JOIN longer USING (lang, phrase)
         WHERE longer.n IS NULL OR 100 * longer.n < 50 * a)
SELECT lang, rank, phrase, a, l, r, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept)
JOIN (SELECT lang, sum(n)::BIGINT AS n FROM phrases WHERE k = 1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
"""
