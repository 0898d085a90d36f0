"""Byte-pair encoding and decoding with an automaton compiled from merge rules.

Texts are read in slices.  Each distinct word of a slice follows the automaton's
transitions once (:mod:`vigil.llm.automaton`), and its token ids are copied to all
its places.  Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.automaton import WORD_END, Automaton
from vigil.llm.memo import received, share
from vigil.sources.tables import read_table

# Unicode's White_Space characters.  str.split() also splits at the four
# information separators below, which are not among them.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
SEPARATORS = "\x1c\x1d\x1e\x1f"
DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Characters of text that a task reads, and words that it spells at once; they bound its memory.
SLICE, WORDS = 2_000_000, 10_000


def numbered() -> dict:
    """A dictionary that gives each new key the next number."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def spread(values: np.ndarray, ends: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that lie before ``ends`` in the order given."""
    taken = sizes[order]
    stops = np.cumsum(taken)
    return values[np.repeat(ends[order] - stops, taken) + np.arange(stops[-1] if len(stops) else 0)]


class TokenCodec:
    """Encodes and decodes text with a word-level vocabulary (the JSON text of a
    tokenizer file whose BPE model marks word ends)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("a BPE vocabulary with word ends is needed")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.automaton = Automaton(model["vocab"], merges)
        self._pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                          if p["type"] == "Split"))
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _stretches(self, text: str) -> list[str]:
        """The text cut at white space, and around special tokens."""
        if "<|" in text and self.special:
            parts = self._specials.split(text)
            if len(parts) > 1:
                return [s for p in parts for s in ([p] if p in self.special else self._stretches(p))]
        if any(c in text for c in SEPARATORS):
            return [*filter(None, regex.split(f"[{WHITE_SPACE}]+", text))]
        return text.split()

    def _words(self, stretch: str) -> list[str]:
        """The words that merges may not cross, in lower case."""
        if stretch in self.special:
            return [stretch]
        if not stretch.isascii():
            stretch = unicodedata.normalize("NFC", stretch)
        # Letter by letter where the end of a word would change the result.
        lowered = "".join(c.lower() for c in stretch) if "Σ" in stretch else stretch.lower()
        return [lowered] if lowered.isalpha() else self._pieces.findall(lowered)

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; stretches and words are encoded once for all of them."""
        stretches, words = numbered(), numbered()
        places = [np.fromiter(map(stretches.__getitem__, s), np.int64, len(s)) for s in map(self._stretches, texts)]
        if not stretches:
            return (np.zeros(0, "<u4") for _ in texts)
        split = [*map(self._words, stretches)]
        per_stretch = np.fromiter(map(len, split), np.int64, len(split))
        by_stretch = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64, per_stretch.sum())
        spelled = [b"?" if w in self.special else w.encode() for w in words]
        runs = [self.automaton.spell(spelled[i:i + WORDS]) for i in range(0, len(spelled), WORDS)]
        ids, n = map(np.concatenate, zip(*runs))
        ends = np.cumsum(n)
        for word in words.keys() & self.special.keys():
            ids[ends[words[word]] - 1] = self.special[word]
        ids = spread(ids.astype("<u4"), ends, n, by_stretch)
        total, last = np.concatenate([[0], np.cumsum(n[by_stretch])]), np.cumsum(per_stretch)
        ends, n = total[last], total[last] - total[last - per_stretch]
        return (spread(ids, ends, n, p) for p in places)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of every text as little-endian unsigned 32-bit numbers."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= SLICE:
                yield from self._slice(held)
                held, size = [], 0
        if held:
            yield from self._slice(held)

    def decode(self, ids) -> str:
        """The labels of ``ids``, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def codec_of(spark: SparkSession, vocabulary: str) -> Broadcast:
    """Compile a vocabulary once and share its tables (some 25 MB, whatever the data)."""
    return share(spark, TokenCodec(vocabulary))


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text.  ``path`` is the file; without one, the word
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, vocabulary: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as ``out`` (array<int>).

    A null or empty text gives an empty array.  An existing column named ``out``
    is replaced."""
    shared = codec_of(df.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = received(shared).encode_all(t.as_py() for t in texts)
            yield pa.array([x.astype(np.int32) for x in encoded], pa.list_(pa.int32()))
    return df.withColumn(out, ids(F.col(text)))


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text of the token ids as ``out``; null ids give an empty text."""
    shared = codec_of(df.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([received(shared).decode(x or ()) for x in lists.to_pylist()], pa.string())
    return df.withColumn(out, texts(F.col(ids)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both.

    ``ids_sha256`` covers the decimal ids joined by spaces, ``decoded_sha256`` the
    decoded text.  Both are made where the ids are, so that ids never travel."""
    shared = codec_of(spark, read_vocabulary())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = received(shared)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for ids in map(np.ndarray.tolist, tool.encode_all(t.as_py() for t in batch.column("text"))):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(tool.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return documents.mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
