"""Corpus jobs: each applies one operator to a whole table of a data folder.

Every job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import (
    language_id,
    length_packing,
    pieces,
    quality_model,
    quality_rules,
    simhash,
    text_repeats,
    token_alignment,
    token_matrix,
    toxicity,
    vector_links,
    warc,
)
from playerpulse.session import work_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list the records."""
    folder = work_folder(spark, "page-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).drop("target_uri", "record_id", "refers_to_record")


def rate_documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the rule verdict of every document."""
    rated = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def pack_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed token-id sequences of every document."""
    return token_matrix.pack_token_ids(_table(spark, data_dir, "documents"))


def pack_by_length_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in as few training sequences as possible."""
    return length_packing.pack_documents(_table(spark, data_dir, "documents"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of the training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = language_id.learn_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def rate_documents_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out of the training."""
    held_out = _fold(5) == 0
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    labels = _table(spark, data_dir, "labels").where(~held_out)
    rated = quality_model.rate_quality(docs, quality_model.learn_quality(docs, labels))
    return rated.select("doc_id", "held_out", "score", "predicted")


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"))


def group_documents_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(_table(spark, data_dir, "documents"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near vectors and near-duplicate group of every embedding."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def measure_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that long repeats take up in every document, and a digest of the rest."""
    return text_repeats.measure_repeats(_table(spark, data_dir, "documents"))


def rate_documents_by_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 2 of 4 is held out of the training."""
    held_out = _fold(4) == 2
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    labels = _table(spark, data_dir, "labels").where(~held_out)
    rated = toxicity.rate_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return rated.select("doc_id", "held_out", "score", "predicted", "passages")


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are.

    The groups of matching tokens are given by their SHA-256.
    """
    aligned = token_alignment.align_documents(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
