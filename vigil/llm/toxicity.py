"""Toxic documents and the words that make them so.

A linear-chain conditional random field labels each word as offending or not.
Only documents carry labels, so the words' labels are derived first: a word offends
if it, or the stem it begins with, is found in toxic documents far more often than
chance allows.  The field generalises from these to spellings it hasn't seen.
A document's score combines the marginals of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import crf
from vigil.llm.memo import Memo, received, share
from vigil.sources.tables import read_table

ROWS_PER_CLASS = 1500      # labelled documents that the model is fitted on, at most
FIELD_ROWS = 1000          # of these, per label, the field's own weights are
FEATURES = 1 << 18
STEMS = (4, 5, 6, 7)         # lengths of the beginnings that may mark a word
EVIDENCE = 24.0            # least log-likelihood ratio of an offending word or stem
CHARACTERS_AT_ONCE = 1_000_000  # texts are scored together up to about this length
RESULT = "struct<score:double,spans:array<struct<start:int,stop:int>>>"


def word_of(chunk: str) -> str:
    """The lower-case letters and digits of a stretch without white space."""
    word = chunk.lower()
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, its beginnings and its ending."""
    names = ["=" + word, *("^" + word[:n] for n in (3, *STEMS)), "$" + word[-3:]]
    return [zlib.crc32(n.encode()) % FEATURES for n in names]


@dataclass
class ToxicityModel:
    weights: np.ndarray   # per feature
    arcs: np.ndarray      # per pair of labels
    scale: np.ndarray     # of a document's statistics, intercept last


def _statistics(marginal: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document: its highest marginal and their sum, on log scales."""
    out = np.zeros((len(sizes), 2))
    full = np.flatnonzero(sizes)
    if len(full):
        at = np.r_[0, np.cumsum(sizes[full])[:-1]]
        out[full] = np.c_[np.maximum.reduceat(marginal, at), np.add.reduceat(marginal, at)]
    return np.log(out + (1e-4, 1e-2))


def _starts(sizes: np.ndarray) -> np.ndarray:
    first = np.zeros(int(sizes.sum()), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return first


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Ridge logistic regression by Newton's method, intercept last."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                             x.T @ (y - p) - ridge * w)
    return w


def offending_words(vocabulary: list[str], words: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word of ``vocabulary``, or a stem it begins with, is tied to
    toxic texts.  ``words`` and ``texts`` give the word and text of each token."""
    marks: dict[str, int] = {}
    of_word = np.array([[marks.setdefault(m, len(marks)) for m in (w, *("^" + w[:n] for n in STEMS))]
                        for w in vocabulary]).reshape(-1, 1 + len(STEMS))
    pairs = np.unique(texts * len(vocabulary) + words)
    text, mark = pairs // len(vocabulary), of_word[pairs % len(vocabulary)]
    pairs = np.unique(text[:, None] * len(marks) + mark)
    text, mark = pairs // len(marks), pairs % len(marks)
    counts = np.array([np.bincount(mark[toxic[text] == k], minlength=len(marks)) for k in (0, 1)], float)
    total = np.bincount(toxic, minlength=2)
    rate, overall = counts / total[:, None], counts.sum(0) / total.sum()
    ratio = 2 * (counts * np.log(np.maximum(rate, 1e-12) / overall)).sum(0)
    return ((ratio >= EVIDENCE) & (rate[1] > 4 * rate[0]))[of_word].any(1)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS,
                 field_rows: int = FIELD_ROWS) -> ToxicityModel:
    """Fit the model on at most ``rows_per_class`` documents of either label, and the field's
    own weights on ``field_rows`` of these.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The rows are
    those with the smallest hashed ids, so they don't depend on the layout.  With
    only one label at hand, every document gets that label's score."""
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    known = documents.select("doc_id").join(known, "doc_id").dropDuplicates(["doc_id"])
    share = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for label in (0, 1):
        part = (known.where(F.col("toxic") == label)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = documents.sparkSession.createDataFrame(chosen.collect(), "doc_id long, toxic int")
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "toxic").collect())
    toxic = np.array([r.toxic for r in rows], int)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(FEATURES), np.ones((2, 2)), np.array([0, 0, 5.0 if toxic.any() else -5.0]))
    number: dict[str, int] = {}
    number_of = lambda chunk: number.setdefault(word_of(chunk), len(number))
    texts = [np.fromiter(map(number_of, (r.text or "").split()), int) for r in rows]
    words, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bad = offending_words(list(number), words, owner, toxic).astype(int)
    # Words offend only where the document does.
    tags = bad[words] & toxic[owner]
    features = np.array([word_features(w) for w in number])
    own = np.concatenate([np.flatnonzero(toxic == k)[:field_rows] for k in (0, 1)])
    held = np.isin(owner, own)
    weights, arcs = crf.train(features, words[held], tags[held], _starts(sizes)[held], FEATURES)
    marginal, _ = crf.marginals(weights[features].sum(1)[words], _starts(sizes), arcs)
    scale = _logistic(_statistics(marginal, sizes), toxic)
    # The sample holds more toxic documents than the labels do.
    scale[2] += np.log(share[1] / share[0]) - np.log(toxic.sum() / (1 - toxic).sum())
    return ToxicityModel(weights, arcs, scale)


_emissions: dict[int, Memo] = {}


def tag(texts: list[str | None], model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Scores of ``texts`` and, per text, where its offending words are."""
    if id(model) not in _emissions:
        _emissions.clear()
        weights = model.weights
        _emissions[id(model)] = Memo(lambda c: np.float32(weights[word_features(word_of(c))].sum()).tobytes(), 250_000)
    memo = _emissions[id(model)]
    parts = [b"".join(map(memo.__getitem__, (t or "").split())) for t in texts]
    sizes = np.array([len(p) // 4 for p in parts], int)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    marginal = np.zeros(0)
    if sizes.sum():
        marginal, _ = crf.marginals(np.frombuffer(b"".join(parts), np.float32).astype(float), _starts(sizes), model.arcs)
        ends = np.cumsum(sizes)
        hits = np.flatnonzero(marginal >= 0.5)
        owner = np.searchsorted(ends, hits, side="right")
        for k in np.unique(owner):
            wanted = set((hits[owner == k] - ends[k] + sizes[k]).tolist())
            spans[k] = [m.span() for i, m in enumerate(re.finditer(r"\S+", texts[k])) if i in wanted]
    x = _statistics(marginal, sizes) @ model.scale[:2] + model.scale[2]
    return 1 / (1 + np.exp(-np.clip(x, -30, 30))), spans


def portions(texts: Iterable[str | None], size: int = CHARACTERS_AT_ONCE) -> Iterator[list[str | None]]:
    """Runs of ``texts`` in order, each closed once it holds ``size`` characters.

    The field needs some hundred bytes a word while it scores, so a whole Arrow
    batch of long texts at once would take far more memory than the texts."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text or "")
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column with each document's ``score`` (0 to 1) and the ``spans`` of its
    offending words (code point offsets).  Null and empty texts score as clean."""
    shared = share(documents.sparkSession, model)

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tagged = [tag(part, received(shared)) for part in portions(t.as_py() for t in batch)]
            scores = np.concatenate([np.zeros(0), *(s for s, _ in tagged)])
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, part in tagged for s in part],
                             pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])
    return scored(F.col(text))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document.  A fifth of the ids, by checksum, is held out: their
    labels are never learned from."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(documents, model).alias("t"))
            .select("doc_id", "held_out", F.col("t.score").alias("score"),
                    (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.col("t.spans").alias("spans")))
