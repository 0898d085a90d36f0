"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics of its text.  Both classes get a
mean and a covariance shrunk towards its diagonal; a score is the difference of
their log densities, computed from Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.memo import received, share
from vigil.sources.tables import read_table

SHRINKAGE = 0.1
_KIND = np.full(256, 4)                       # kinds of UTF-8 bytes: other letters,
_KIND[:128] = 3                               # signs,
_KIND[[9, 10, 11, 12, 13, 32]] = 5            # white space,
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 2, 1, 0  # digits, capitals, small letters
STATISTICS = 8


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text: word lengths, repetition and signs.

    Each is taken as if a few typical words and lines came with the text, so that
    short texts are not judged by chance."""
    text = text or ""
    words, lines = text.split(), text.splitlines()
    kinds = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    size, n, rows = int(kinds[:5].sum()), len(words), len(lines)
    share = lambda x, of: np.arcsin(np.sqrt(x / of))
    return [np.log((size + 100) / (n + 20)), np.log((len(set(words)) + 20) / (n + 20) ** 0.8),
            share(kinds[1] + 2, size + 100), share(kinds[2], size + 100), share(kinds[3] + 2, size + 100),
            share(len(set(lines)) + 5, rows + 5), np.log((size + 1000) / (rows + 5)),
            share(sum(map(str.isalpha, words)) + 18, n + 20)]


@dataclass
class QualityModel:
    means: np.ndarray    # per class
    factors: np.ndarray  # inverse Cholesky factors per class
    offsets: np.ndarray  # log prior less half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        far = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
        log = [o - 0.5 * d.sum(1) for o, d in zip(self.offsets, far)]
        return 1 / (1 + np.exp(-np.clip(log[1] - log[0], -30, 30)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rows' outer products per class, a one ahead of the statistics."""
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        if batch.num_rows:
            x = np.c_[np.ones(batch.num_rows), np.array(batch.column(0).to_pylist())]
            y = np.array(batch.column(1).to_pylist())
            for k in (0, 1):
                sums[k] += x[y == k].T @ x[y == k]
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(sums.reshape(2, -1).tolist())], ["label", "sums"])


def fit_quality(documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Only each class's summed products leave the tasks.  A class without rows gets
    no weight, so every document then belongs to the other; without any label all
    scores are a half."""
    known = labels.select("doc_id", F.col("quality").cast("int")).where("quality in (0, 1)").dropDuplicates(["doc_id"])
    measured = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measured, "doc_id long, x array<double>")
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    parts = (measured.join(known, "doc_id").select("x", "quality")
             .mapInArrow(_moments, "label int, sums array<double>")
             .select("label", F.posexplode("sums").alias("k", "v")).groupBy("label", "k").agg(F.sum("v").alias("v")))
    for r in parts.collect():
        sums[r.label].flat[r.k] = r.v
    return _model(sums, shrinkage)


def _model(sums: np.ndarray, shrinkage: float) -> QualityModel:
    n = sums[:, 0, 0]
    means = sums[:, 0, 1:] / np.maximum(n, 1)[:, None]
    factors, offsets = [], []
    for k in (0, 1):
        spread = sums[k, 1:, 1:] / max(n[k], 1) - np.outer(means[k], means[k])
        own = np.diag(np.maximum(np.diag(spread), 0) + 1e-4)
        low = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * own + 1e-6 * np.eye(STATISTICS))
        factors.append(np.linalg.inv(low))
        offsets.append(np.log(max(n[k], 1e-9) / max(n.sum(), 1)) - np.log(np.diag(low)).sum())
    if not n.all():  # nothing to tell apart
        means[:], factors, offsets = 0, [np.zeros_like(factors[0])] * 2, [30.0 * (x > 0) for x in n]
    return QualityModel(means, np.array(factors), np.array(offsets))


def quality(documents: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """A column with each document's score, 0 to 1, the higher the better."""
    shared = share(documents.sparkSession, model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch.to_pylist()]).reshape(-1, STATISTICS)
            yield pa.array(received(shared).score(x), pa.float64())
    return scored(F.col(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document.  A third of the ids, by checksum, is held out: their
    labels are never learned from."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = quality(documents, fit_quality(documents, labels.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
