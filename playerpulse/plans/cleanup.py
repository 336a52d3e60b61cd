"""Data-quality jobs that show what to mend where the data comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.cleaning import plain_text
from playerpulse.plans.scoring import data_dictionary
from playerpulse.schema import COLUMN_DESCRIPTIONS, PLAYERS_SCHEMA
from playerpulse.sources.tables import batch_requests_in, players_in, score_requests_in, segment_catalog_in

#: Single-character changes up to which a spelling is taken for a canonical segment.
MAX_EDITS = 2


def segment_text_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical segment texts of each table, how often they occur and what they most likely mean.

    The suggestion is the canonical segment within two edits, case and outer
    white space aside; of equally near ones the first by name, null if none is.
    """
    catalog = segment_catalog_in(spark, data_dir).select(F.col("segment").alias("canonical")).distinct()
    requests = score_requests_in(spark, data_dir).select("request_id", "segment").dropDuplicates(["request_id"])
    records = batch_requests_in(spark, data_dir).select(F.explode("players").alias("r")).select("r.segment")
    sources = {"players": players_in(spark, data_dir), "score_requests": requests, "batch_requests": records}
    texts = None
    for name, table in sources.items():
        # Counted per table first, so that only distinct spellings go on.
        counts = table.where("segment is not null").groupBy("segment").agg(F.count(F.lit(1)).alias("lines"))
        counts = counts.select(F.lit(name).alias("source"), F.col("segment").alias("segment_text"), "lines")
        texts = counts if texts is None else texts.union(counts)
    odd = texts.join(catalog, F.col("segment_text") == F.col("canonical"), "left_anti")
    names = F.array(*[F.lit(r["canonical"]) for r in catalog.orderBy("canonical").collect()])
    near = F.array_min(F.filter(
        F.transform(names, lambda n: F.struct(F.levenshtein(F.lower(n), plain_text("segment_text")).alias("edits"), n.alias("segment"))),
        lambda c: c["edits"] <= MAX_EDITS))
    return odd.select("source", "segment_text", "lines", near["segment"].alias("suggested_segment"))


def player_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, meaning and number of missing values of each column of the player table.

    The data dictionary's JSON document, written on the way, holds the same descriptions.
    """
    data_dictionary(spark, data_dir)
    missing = [F.count_if(F.col(f.name).isNull() | F.isnan(f.name) if f.dataType.typeName() == "double"
                          else F.col(f.name).isNull()).alias(f.name) for f in PLAYERS_SCHEMA.fields]
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(COLUMN_DESCRIPTIONS[f.name]).alias("description"), F.col(f.name).alias("missing_lines"))
            for i, f in enumerate(PLAYERS_SCHEMA.fields, 1)]
    return players_in(spark, data_dir).agg(*missing).select(F.inline(F.array(*rows)))
