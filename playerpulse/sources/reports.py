"""JSON reports: the feature manifest, model evaluations and importances.

Reports are small tables written as JSON folders and read back with a
declared schema, so a reader never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("total_features", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("feature_groups", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("target_7day_churn_rate", T.DoubleType()),
        T.StructField("target_30day_churn_rate", T.DoubleType()),
    ]
)

EVALUATION_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ("roc_auc", "f1_score", "precision", "recall")]
    + [T.StructField(n, T.LongType()) for n in ("tn", "fp", "fn", "tp")]
    + [
        T.StructField(n, T.DoubleType())
        for n in ("churners_saved", "value_saved", "total_retention_cost", "net_value", "roi_percent")
    ]
)
EVALUATION_COLUMNS = tuple(f.name for f in EVALUATION_SCHEMA.fields)

IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a small report table as JSON (one file when ``single_file``)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
