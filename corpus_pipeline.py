"""Prepare a text corpus for training: grade, deduplicate, mix and encode its documents.

Run it on a folder that holds ``documents`` and ``labels`` as Parquet::

    run(spark, "hdfs:///corpora/2026-08").write.parquet("hdfs:///training/2026-08")

Each stage reads what the stage before it has written, so a stage that fails is
all that has to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.llm import exact_copies, frames, jaccard_join, mixing, pieces, quality
from zoneflow.llm.queries import MIX_CYCLE, table, vocabulary


def accept_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality(table(spark, sf_dir, "documents"), quality.label_ratings(table(spark, sf_dir, "labels")))
    return quality.accepted_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words overlap by three quarters."""
    return jaccard_join.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents until each source has its share; well-rated ones come first, some come twice."""
    mix = mixing.mix_sources(docs, MIX_CYCLE, 1.5, 2, mixing.label_quality(table(spark, sf_dir, "labels")))
    return mixing.mixed_documents(docs, mix)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return pieces.encode_documents(docs, pieces.read_model(docs, vocabulary()))


STAGES = [
    ("quality classifier", accept_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = frames.saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
