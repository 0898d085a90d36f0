"""Fill-in-the-middle rearrangement of texts by rotating blocks in place.

A text is cut twice into prefix, middle and suffix.  A marker goes before each
part, and two neighbouring blocks of the marked bytes change places by three
reversals: each block is reversed, then both together.  The same rotation on the
marked text takes the blocks back, so the original is restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table

# Markers of prefix, suffix and middle, in this order.
MARKERS = ("<P>", "<S>", "<M>")
# Percent of texts that are rearranged, and of these those that put the suffix first.
RATE, SUFFIX_FIRST = 90, 20
BLOCK = 1 << 20  # bytes looked through at once for a cut

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def rotate(data: np.ndarray, start: int, cut: int, stop: int) -> None:
    """Exchange the blocks ``start:cut`` and ``cut:stop`` in place."""
    for a, b in ((start, cut), (cut, stop), (start, stop)):
        data[a:b] = data[a:b][::-1]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where a unit begins in UTF-8 bytes: a run of the letters A-Z and a-z, or any
    other single character."""
    letter = (data | 32) - np.uint8(97) < 26
    starts = ~letter & (data & 0xC0 != 0x80)
    starts[letter] = True
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def place(marks: np.ndarray, number: int) -> int:
    """The place of mark ``number``, or the end if there are no more."""
    for low in range(0, len(marks), BLOCK):
        found = np.flatnonzero(marks[low:low + BLOCK])
        if number < len(found):
            return low + int(found[number])
        number -= len(found)
    return len(marks)


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def rearranged(text: str, draws: tuple[int, int, int, int],
               markers: tuple[str, str, str] = MARKERS) -> tuple[int, str, int | None, int | None, str]:
    """Units, form (``plain``, ``psm`` or ``spm``), characters of prefix and middle,
    and the text in that form."""
    data = text.encode()
    given = np.frombuffer(data, np.uint8)
    starts = unit_starts(given)
    n = int(np.count_nonzero(starts))
    if not text or draws[2] % 100 >= RATE or any(m in text for m in markers):
        return n, "plain", None, None, text
    first, second = sorted(place(starts, d % (n + 1)) for d in draws[:2])
    prefix, suffix, middle = (m.encode() for m in markers)
    marked = bytearray(data)
    marked[second:second] = suffix
    marked[first:first] = middle
    marked[0:0] = prefix
    view = np.frombuffer(marked, np.uint8)
    middle_at, suffix_at = len(prefix) + first, len(prefix) + second + len(middle)
    suffix_first = draws[3] % 100 < SUFFIX_FIRST
    rotate(view, 0 if suffix_first else middle_at, suffix_at, len(view))
    return (n, "spm" if suffix_first else "psm", characters(given[:first]), characters(given[first:second]),
            marked.decode())


def restored(text: str, form: str, markers: tuple[str, str, str] = MARKERS) -> str:
    """The original of a rearranged text, from the text and its form alone."""
    if form == "plain":
        return text
    prefix, suffix, middle = (m.encode() for m in markers)
    marked = bytearray(text.encode())
    view = np.frombuffer(marked, np.uint8)
    if form == "spm":  # suffix, prefix, middle
        suffix_size = marked.index(prefix)
        rotate(view, 0, suffix_size, len(view))
        suffix_at = len(view) - suffix_size
    else:  # prefix, suffix, middle
        low, cut = marked.index(suffix), marked.index(middle)
        rotate(view, low, cut, len(view))
        suffix_at = low + len(view) - cut
    middle_at = marked.index(middle)
    del view  # a bytearray that is looked at can't change its size
    for at, marker in ((suffix_at, suffix), (middle_at, middle), (0, prefix)):
        del marked[at:at + len(marker)]
    return marked.decode()


def check_markers(markers: tuple[str, str, str]) -> None:
    """Markers that overlap could seem to stand where none was put."""
    for i, a in enumerate(markers):
        for j, b in enumerate(markers):
            if not a or i != j and b in a or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                raise ValueError("markers must not be empty, contain one another or overlap")


def draws_of(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on seed and key only."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", out: str = "fim", seed: int = 1,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add ``out``: a struct of ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    Cuts and form depend on ``seed`` and ``key``, so rows that repeat a key and text
    give the same result; a null key counts as an empty one.  Null and empty texts stay
    empty and ``plain``, as do texts that contain a marker.  A column named ``out`` is
    replaced."""
    check_markers(markers)

    @F.arrow_udf(RESULT)
    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                          ("middle_chars", pa.int64()), ("output", pa.string())])
        for texts, draws in batches:
            rows = [rearranged(t.as_py() or "", d, markers) for t, d in zip(texts, draws.to_pylist())]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)],
                                             fields=list(kind)) if rows else pa.array([], kind)
    return df.withColumn(out, rearrange(F.col(text), draws_of(F.col(key), seed)))


def restore(df: DataFrame, text: str = "output", form: str = "form", out: str = "restored",
            markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add the original of each rearranged ``text`` as ``out``; a null text gives null."""
    @F.arrow_udf("string")
    def original(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in batches:
            yield pa.array([t.as_py() and restored(t.as_py(), f, markers) for t, f in zip(texts, forms.to_pylist())],
                           pa.string())
    return df.withColumn(out, original(F.col(text), F.col(form)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, restore it from the
    result alone, and return digests of both."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = restore(fill_in_middle(documents).select("doc_id", "fim.*"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
