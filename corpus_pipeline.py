"""From raw documents to packed training sequences.

Four stages, each on all that the one before it kept: toxic documents go, then those
of low quality, then all but one of each group of near duplicates, and what remains
is packed.  Every stage's result is written and read again, so a lost executor
costs a reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm.jaccard import near_duplicates
from vigil.llm.packing import pack
from vigil.llm.quality import fit_quality, quality
from vigil.llm.tables import stored
from vigil.llm.tokenize import read_vocabulary
from vigil.llm.toxicity import fit_toxicity, toxicity
from vigil.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, fitted on the labelled ones, clears."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(docs, model)["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely of good quality than not."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality(docs, model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    surplus = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
