"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept, and all but the last
return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import language_id, length_packing, quality_rules, simhash, text_repeats
from playerpulse.llm.tables import stored

#: Least share of a text's words that its language must hold. Of held-out texts in four
#: languages, 99.9 % have more; a text without a main language has less.
MIN_LANGUAGE_SCORE = 0.5


def _wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` with whole rows in one column beside the text, so that no operator's columns replace theirs."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.apply_quality_rules(_wrapped(docs)).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach.

    If none is labelled, no language is known, and every text with a letter stays.
    """
    model = language_id.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(language_id.LETTER))
    judged = language_id.identify_languages(_wrapped(docs), model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates."""
    groups = simhash.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one."""
    cut = text_repeats.remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return length_packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing what each leaves."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
