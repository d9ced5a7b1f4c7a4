"""From raw documents to training sequences, in five stages.

Each stage takes all that the one before it kept.  ``run`` writes every stage's result as a
Parquet table in the session's shared folder and hands the next stage the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.contamination import without_contaminated
from orglink.llm.corpus import read_corpus, stored
from orglink.llm.near_duplicates import without_near_duplicates
from orglink.llm.packing import pack_documents
from orglink.llm.quality import GOOD_SCORE, learn_quality, score_quality
from orglink.llm.secrets import redact_secrets


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the ``labels`` table."""
    net = learn_quality(docs, read_corpus(spark, folder, "labels"))
    return score_quality(docs, net, "__score").where(F.col("__score") >= GOOD_SCORE).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table."""
    return without_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("secret redaction", hide_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the last one's table."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
