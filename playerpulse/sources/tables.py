"""Readers and writers of the player-retention tables.

Every reader applies the declared schema, so no scan infers types, and Catalyst
can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.schema import (
    BATCH_REQUESTS_SCHEMA,
    PLAYERS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    SEGMENT_CATALOG_SCHEMA,
)

# CSV options that keep text exactly: blanks and tabs survive, NaN and the
# infinities keep their spelling, and null is written as \N so that an empty
# string (written "") stays distinct from null. Text that begins with a backslash
# gets another one in front, so that it is never taken for null.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def table_files(spark: SparkSession, path: str) -> tuple[bool, list[tuple[str, int, int]]]:
    """Whether ``path`` is a folder, and the name, size and change time of its files.

    Any file system that Spark reads will do; a missing path is an error.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    files = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in store.listStatus(location)]
    return store.getFileStatus(location).isDirectory(), sorted(files)


def _each_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to text that begins with a backslash."""
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def read_players(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a player table (Parquet, or headed CSV) with the declared 17-column schema."""
    if fmt == "csv":
        return _each_text(spark.read.schema(PLAYERS_SCHEMA).options(**CSV_OPTIONS).csv(path),
                          lambda text: F.substring(text, 2, 2**31 - 1))
    return spark.read.schema(PLAYERS_SCHEMA).parquet(path)


def write_players(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write a player table as a folder of headed CSV files (no index column), or Parquet."""
    if fmt == "csv":
        escaped = _each_text(df, lambda text: F.concat(F.lit("\\"), text))
        escaped.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    else:
        df.write.mode(mode).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(path)


def read_batch_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BATCH_REQUESTS_SCHEMA).parquet(path)


def read_segment_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_CATALOG_SCHEMA).parquet(path)


def players_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_players(spark, table_path(folder, "players"))


def score_requests_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_score_requests(spark, table_path(folder, "score_requests"))


def batch_requests_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_batch_requests(spark, table_path(folder, "batch_requests"))


def segment_catalog_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_segment_catalog(spark, table_path(folder, "segment_catalog"))
