"""From raw documents to token sequences for training: clean, dedup, mix and encode.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the other tables.  All stages but the last return the
documents they keep with their columns as they were; the last returns pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact_dedup import drop_exact_copies
from tidemark.llm.mixing import mix, repeat_documents
from tidemark.llm.pieces import default_model, sample_segmentations
from tidemark.llm.quality import drop_poor_documents
from tidemark.llm.simhash import drop_near_copies
from tidemark.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return drop_poor_documents(docs, labels, threshold=0.3)


def keep_unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each set of documents that are equal up to white space."""
    return drop_exact_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their target weights."""
    return repeat_documents(mix(docs, weights=(3, 1, 2), share=1.5, max_epochs=2))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample two segmentations of each document."""
    return sample_segmentations(docs, default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_unique),
    ("near dedup", keep_distinct),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each of them keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
