"""Clean a document table and pack it for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import exact_dedup, packing, simhash, toxicity
from rowtide.llm.queries import document_lexicon, read
from rowtide.llm.staging import written


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    scored = toxicity.score_column(docs, document_lexicon(docs, read(spark, data_dir, "labels")))
    return scored.where("predicted = 0").select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all remaining documents with their sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
