"""Each corpus operator applied to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_lake_root
from . import exact_copies, jaccard_join, licences, mixing, personal_data, pieces, quality, repeated_passages, url_rules, vector_search, warc

MIX_CYCLE = (3, 1, 2)
URL_RULES = (
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words a mix of 150% of the corpus takes of every document, sources weighed 3, 1, 2 in turn."""
    labels = mixing.label_quality(table(spark, folder, "labels"))
    mix = mixing.mix_sources(table(spark, folder, "documents"), MIX_CYCLE, 1.5, 2, labels)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "times")


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.exact_groups(table(spark, folder, "documents"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from a model fitted to reviewers' labels."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, quality.label_ratings(table(spark, folder, "labels")))
    return quality.grade_documents(docs.select("doc_id", "text"), model).drop("text")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every whole text; the vocabulary lies in the folder TOKENIZER_DIR names."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_documents(docs, pieces.read_model(docs, vocabulary()))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def vocabulary() -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, fitting rule and verdict of every crawled page's URL."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document's notices name."""
    docs = table(spark, folder, "documents")
    return licences.document_licences(docs, licences.train_licences(licences.sample_prose(docs)))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every whole text."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"), personal_data.train_trees(spark))
    base, every = (personal_data.written(F.col(c)) for c in ("base", "found"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(base, 256).alias("base_sha256"), every.alias("spans")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    rows = table(spark, folder, "documents").withColumn("row", F.monotonically_increasing_id())
    return jaccard_join.similar_documents(rows).select("doc_id", "n_shingles", "component_id")


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back: its payload's size and digest, and the page that holds it."""
    archives = f"{fresh_lake_root(spark)}/archives"
    capture = F.concat_ws("/", "_metadata.file_path", "_metadata.row_index")
    warc.write_archives(table(spark, folder, "pages").select(capture.alias("capture"), "page_id", "url", "html"), archives)
    records = warc.read_archives(spark, archives)
    # Digests are taken of what was read; revisits hold no payload, only its digest.  Pages then stay behind.
    stored = F.col("type") != "revisit"
    small = F.when(F.col("type") == "metadata", F.col("payload"))
    records = records.withColumn("digest", F.when(stored, F.sha1("payload")).otherwise(F.col("digest"))).withColumn("payload", small)
    page_id = warc.metadata_field(F.col("metadata.payload"), "page_id")
    kept_by = warc.metadata_field(F.col("metadata.payload"), "same-payload-as")
    return warc.captures(records).select(
        page_id.cast("long").alias("page_id"),
        "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        kept_by.cast("long").alias("refers_to"),
    )
