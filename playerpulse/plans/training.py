"""The training pipeline: split, feature tables, models, evaluation and reports.

Stages hand over through tables written under one run folder (in the
session's shared checkpoint folder), so every stage reads what the previous
one wrote, lineage stays short, and a lost executor costs a stage, not the run.

* split       -- relabel the snapshot and split it 80/20 stratified by segment;
* features    -- engineer each split with statistics fitted on that split,
                 write the 56-column tables, the 47-input matrices per horizon
                 and the feature manifest;
* train       -- fit one class-weighted boosted-tree model per horizon on the
                 zero-filled train matrix, evaluate on the test split, save the
                 models with the train-split statistics, the evaluation and the
                 importances.

Within a session each stage runs once per data folder; later jobs reuse it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import rules
from playerpulse.functions.features import FEATURE_COLUMNS
from playerpulse.operators import evaluate as ev
from playerpulse.operators import features as feat
from playerpulse.operators import prepare as prep
from playerpulse.operators.boosting import BoostedTrees, Fit
from playerpulse.operators.model import GBT_PARAMS, ChurnModels, probability, train_models
from playerpulse.schema import HORIZONS, LABELS, PLAYER_COLUMNS
from playerpulse.session import materialise, wide_tables, work_folder
from playerpulse.sources import reports
from playerpulse.sources.tables import players_in, read_players, table_files, table_path

SPLITS = ("train", "test")

# The four named groups of the importance breakdown.
IMPORTANCE_GROUPS = (
    ("Engagement", ("engagement_score", "session_frequency_per_week", "total_playtime_hours", "play_intensity")),
    ("Inactivity", ("days_since_last_login", "recency_score", "inactivity_risk", "activity_decay")),
    ("Spending", ("total_spending_usd", "spending_per_hour", "is_spender", "purchase_frequency")),
    ("Social", ("friend_count", "chat_messages_sent", "social_score", "is_social")),
)

FEATURE_SETS = {
    "all": prep.FEATURE_NAMES,
    "no_idle": tuple(n for n in prep.FEATURE_NAMES if n not in prep.IDLE_DERIVED),
}


class TrainingRun:
    """Paths and completed stages of one training run."""

    def __init__(self, root: str, source: str):
        self.root = root
        self.source = source
        self.done: set[str] = set()
        self.lock = threading.Lock()

    def split(self, name: str) -> str:
        return f"{self.root}/split/split={name}"

    def engineered(self, name: str) -> str:
        return f"{self.root}/engineered/{name}"

    def matrix(self, name: str, horizon: str) -> str:
        return f"{self.root}/matrix/{name}_{horizon}"

    def manifest(self) -> str:
        return f"{self.root}/reports/manifest"

    def split_summary(self) -> str:
        return f"{self.root}/reports/split_summary"

    def models(self, tag: str) -> str:
        return f"{self.root}/models/{tag}"

    def evaluation(self, tag: str) -> str:
        return f"{self.root}/reports/evaluation_{tag}"

    def importance(self, tag: str) -> str:
        return f"{self.root}/reports/importance_{tag}"

    def group_importance(self, tag: str) -> str:
        return f"{self.root}/reports/group_importance_{tag}"


_RUNS: dict[tuple[str, str, str], TrainingRun] = {}
_RUNS_LOCK = threading.Lock()


def training_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The session's run for this data folder, created anew when its player table has changed."""
    key = (spark.sparkContext.applicationId, data_dir, str(table_files(spark, table_path(data_dir, "players"))))
    with _RUNS_LOCK:
        if key not in _RUNS:
            _RUNS[key] = TrainingRun(work_folder(spark, "training"), table_path(data_dir, "players"))
        return _RUNS[key]


# ---------------------------------------------------------------- split stage


def relabel(df: DataFrame) -> DataFrame:
    """The 17 player columns with both labels recomputed from days since last login."""
    return df.withColumns({c: rules.churn_label(int(h.rstrip("day"))) for h, c in LABELS.items()}).select(
        *PLAYER_COLUMNS
    )


def split_summary(split_lines: DataFrame) -> DataFrame:
    """Lines and churn rates per (split, segment)."""
    return split_lines.groupBy("split", "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("churned_7day").alias("churn_rate_7day"),
        F.avg("churned_30day").alias("churn_rate_30day"),
    )


def run_split(spark: SparkSession, run: TrainingRun, test_share: float = 0.2, seed: int = 42) -> None:
    """Write the relabelled lines partitioned by split, and the per-split summary."""
    players = relabel(read_players(spark, run.source))
    lines = prep.stratified_split(players, "segment", test_share, seed)
    lines.write.mode("overwrite").partitionBy("split").parquet(f"{run.root}/split")
    reports.write_report(split_summary(spark.read.parquet(f"{run.root}/split")), run.split_summary())


def split_lines(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """Every line of both splits with its ``split``."""
    parts = [spark.read.parquet(run.split(n)).withColumn("split", F.lit(n)) for n in SPLITS]
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------- feature stage


def manifest(train: DataFrame, names=prep.FEATURE_NAMES) -> DataFrame:
    """One row: input count, ordered names, feature groups and the train churn rates."""
    groups = prep.feature_groups(names)
    group_map = F.create_map(
        *[x for g, members in groups.items() for x in (F.lit(g), F.array(*[F.lit(n) for n in members]))]
    )
    return train.agg(
        F.lit(len(names)).cast("int").alias("total_features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        group_map.alias("feature_groups"),
        F.avg("churned_7day").alias("target_7day_churn_rate"),
        F.avg("churned_30day").alias("target_30day_churn_rate"),
    )


def run_features(spark: SparkSession, run: TrainingRun) -> None:
    """Engineer each split with its own statistics; write tables, matrices and the manifest."""
    for name in SPLITS:
        lines = spark.read.parquet(run.split(name))
        stats = feat.fit_feature_stats(lines)
        if name == "train":
            stats.save(f"{run.root}/feature_stats_train")
        feat.engineer_player_table(lines, stats).write.mode("overwrite").parquet(run.engineered(name))
        engineered = spark.read.parquet(run.engineered(name))
        for horizon, label in LABELS.items():
            prep.model_matrix(engineered, label).write.mode("overwrite").parquet(run.matrix(name, horizon))
    train = spark.read.parquet(run.split("train"))
    reports.write_report(manifest(train), run.manifest())


def feature_lines(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """Every engineered line of both splits with its ``split``."""
    parts = [spark.read.parquet(run.engineered(n)).withColumn("split", F.lit(n)) for n in SPLITS]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------- train stage


def holdout(spark: SparkSession, run: TrainingRun, models: ChurnModels) -> DataFrame:
    """Test lines with both labels and both models' probabilities and classes."""
    test = spark.read.parquet(run.engineered("test"))
    inputs = prep.impute_zero(
        test.select("player_id", *LABELS.values(), *[F.col(c).cast("double").alias(c) for c in models.features]),
        models.features,
    )
    out = inputs
    for horizon, model in models.models.items():
        out = probability(model, out, horizon)
    return out.select(
        "player_id", *LABELS.values(), *[f"prob_{h}" for h in models.models],
        *[(F.col(f"prob_{h}") > F.lit(0.5)).cast("int").alias(f"pred_{h}") for h in models.models],
    )


def evaluation(predictions: DataFrame) -> DataFrame:
    """One row per model: test AUC, metrics, confusion counts and campaign value."""
    scored = None
    for horizon, label in LABELS.items():
        part = predictions.select(
            F.lit(horizon).alias("horizon"), F.col(label).alias("label"), F.col(f"prob_{horizon}").alias("score")
        ).where(F.col("label").isNotNull() & F.col("score").isNotNull())
        scored = part if scored is None else scored.unionByName(part)
    counts = ev.confusion_matrix(scored, 0.5)
    auc = ev.roc_auc(scored).select("horizon", "roc_auc")
    roi = ev.roi_columns()
    joined = counts.join(auc, "horizon", "left")
    return joined.select(
        F.col("horizon").alias("model"), "roc_auc", *ev.metric_columns(), "tn", "fp", "fn", "tp",
        *[roi[n].alias(n) for n in ("churners_saved", "value_saved", "total_retention_cost", "net_value",
                                    "roi_percent")],
    ).select(*reports.EVALUATION_COLUMNS)


def group_importance(importance: DataFrame, model: str = "7day", groups=IMPORTANCE_GROUPS) -> DataFrame:
    """Sum of a model's importances per named group, largest first; empty groups dropped."""
    spark = importance.sparkSession
    members = spark.createDataFrame(
        [(g, f) for g, feats in groups for f in feats], "group_name string, feature string"
    )
    sums = (
        importance.where(F.col("model") == model)
        .join(F.broadcast(members), "feature")
        .groupBy("group_name")
        .agg(F.sum("importance").alias("importance"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("group_name")))
    return sums.select("group_name", "importance", rank.cast("int").alias("rank"))


def train_inputs(spark: SparkSession, run: TrainingRun, features) -> DataFrame:
    """player_id, the zero-filled inputs and both labels of every train line: the matrices of both horizons in one."""
    train = spark.read.parquet(run.engineered("train"))
    both = train.select("player_id", *[F.col(n).cast("double").alias(n) for n in features], *LABELS.values())
    return prep.impute_zero(both, features)


def horizon_fits() -> list[Fit]:
    """The fit of each horizon's model on all train lines."""
    return [Fit(h, label, GBT_PARAMS["maxIter"], GBT_PARAMS["maxDepth"]) for h, label in LABELS.items()]


def run_train(spark: SparkSession, run: TrainingRun, tag: str = "all", fitted: list[BoostedTrees] | None = None) -> None:
    """Fit both horizons, save models and statistics, write evaluation and importances.

    ``fitted`` holds the models of :func:`horizon_fits` if they were fitted together with others.
    """
    features = FEATURE_SETS[tag]
    # Both horizons are fitted in the same passes over the lines.
    fitted = fitted or train_models(train_inputs(spark, run, features), horizon_fits(), features)
    models = dict(zip(LABELS, fitted, strict=True))
    stats = feat.FeatureStats.load(spark, f"{run.root}/feature_stats_train")
    bundle = ChurnModels(models, stats, features)
    bundle.save(run.models(tag))
    preds = holdout(spark, run, bundle)
    reports.write_report(evaluation(preds), run.evaluation(tag))
    imp = spark.createDataFrame(bundle.importance_rows(), reports.IMPORTANCE_SCHEMA)
    imp.coalesce(1).write.mode("overwrite").parquet(run.importance(tag))
    reports.write_report(group_importance(spark.read.parquet(run.importance(tag))), run.group_importance(tag))


def ensure(spark: SparkSession, data_dir: str, stage: str, tag: str = "all") -> TrainingRun:
    """The run for ``data_dir`` with ``stage`` (split, features or train) completed."""
    run = training_run(spark, data_dir)
    with run.lock, wide_tables(spark):
        if "split" not in run.done:
            run_split(spark, run)
            run.done.add("split")
        if stage in ("features", "train") and "features" not in run.done:
            run_features(spark, run)
            run.done.add("features")
        if stage == "train" and f"train:{tag}" not in run.done:
            run_train(spark, run, tag)
            run.done.add(f"train:{tag}")
    return run


def load_models(spark: SparkSession, data_dir: str, tag: str = "all") -> ChurnModels:
    """The session's trained models for the folder, training them on first use."""
    run = ensure(spark, data_dir, "train", tag)
    return ChurnModels.load(spark, run.models(tag))


# ---------------------------------------------------------------------- jobs


def prepare_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's relabelled horizons and its split, read back from the written tables."""
    run = ensure(spark, data_dir, "split")
    return split_lines(spark, run).select(
        "player_id", "segment", "days_since_last_login", "churned_7day", "churned_30day", "split"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment of every line, stratified by stored segment."""
    lines = prep.stratified_split(players_in(spark, data_dir), "segment", 0.2, 42)
    return lines.select("player_id", "segment", "split")


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_id, split and the 39 features of each line, fitted within its split."""
    run = ensure(spark, data_dir, "features")
    return feature_lines(spark, run).select("player_id", "split", *FEATURE_COLUMNS)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature manifest read back from its JSON report."""
    run = ensure(spark, data_dir, "features")
    return reports.read_report(spark, run.manifest(), reports.MANIFEST_SCHEMA)


def train_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation of both horizon models on the test split, read back from its JSON report."""
    run = ensure(spark, data_dir, "train", "all")
    return reports.read_report(spark, run.evaluation("all"), reports.EVALUATION_SCHEMA)


def train_without_idle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_churn_models, without the eight inputs derived from days since last login."""
    run = ensure(spark, data_dir, "train", "no_idle")
    return reports.read_report(spark, run.evaluation("no_idle"), reports.EVALUATION_SCHEMA)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' probabilities and classes for every test line beside its labels."""
    run = ensure(spark, data_dir, "train", "all")
    return holdout(spark, run, ChurnModels.load(spark, run.models("all")))


def _ranked_importance(spark: SparkSession, data_dir: str, top_n: int, tag: str = "all") -> DataFrame:
    run = ensure(spark, data_dir, "train", tag)
    imp = spark.read.parquet(run.importance(tag))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature")))
    return imp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top_n).select(
        "model", "rank", "feature", "importance"
    )


def feature_importance_top(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Each model's top importances, the served importance lookup."""
    return _ranked_importance(spark, data_dir, top_n)


def feature_analysis_report(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Top 15 importances of both models; the 7-day group breakdown is written beside it."""
    return _ranked_importance(spark, data_dir, top_n)


def group_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7-day model's importances summed over four named feature groups."""
    run = ensure(spark, data_dir, "train", "all")
    return group_importance(spark.read.parquet(run.importance("all")))


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric with the 7-day and 30-day model values side by side."""
    ev_rows = train_churn_models(spark, data_dir)
    metrics = [c for c in reports.EVALUATION_COLUMNS if c != "model"]
    long = ev_rows.select(
        "model",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("kv"),
    ).select("model", "kv.metric", "kv.value")
    wide = long.groupBy("metric").pivot("model", list(HORIZONS)).agg(F.first("value"))
    return wide.select(
        "metric", F.col("7day").alias("model_7day"), F.col("30day").alias("model_30day")
    )



def _engineered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.engineer_player_table(players_in(spark, data_dir))


def model_matrix_job(spark: SparkSession, data_dir: str, target: str = "churned_7day") -> DataFrame:
    """player_id, the 47 inputs in manifest order and the target label, not imputed."""
    return prep.model_matrix(_engineered_snapshot(spark, data_dir), target)


def impute_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7-day model matrix with missing and infinite inputs set to 0."""
    return prep.impute_zero(model_matrix_job(spark, data_dir))


def impute_median_job(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """The 7-day model matrix with missing inputs set to the column's median over the table.

    The matrix is checkpointed once, so the median passes and the fill read
    the same materialised rows.
    """
    matrix = materialise(model_matrix_job(spark, data_dir))
    return prep.impute_median(matrix, approx=approx)


def impute_median_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_median_job with one-pass approximate medians."""
    return impute_median_job(spark, data_dir, approx=True)
