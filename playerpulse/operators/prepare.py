"""Data preparation: stratified train/test split, model matrix and imputation.

Stratified split
    With N lines, exactly T = ceil(test_share * N) lines go to test, shared
    among strata by largest remainder. A line's place in its stratum is the
    64-bit hash of the seed and all of its columns, so the assignment does not
    depend on line order or partitioning, and identical lines are
    interchangeable. To pick the t smallest hashes of a stratum without
    ranking the whole stratum in one task, lines are counted per (stratum,
    16-bit hash prefix); only the single boundary prefix of each stratum is
    ranked with a window, every other line is decided by its prefix alone.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.functions.cleaning import missing_or_infinite
from playerpulse.operators.keyed import join_large_table, number_rows
from playerpulse.operators.quantiles import approx_quantiles, exact_quantiles
from playerpulse.schema import MEASURES
from playerpulse.session import materialise

NUMERIC_FEATURES = tuple(c for c in fx.FEATURE_COLUMNS if c not in fx.CATEGORICAL_FEATURES)
# The model inputs: the eleven raw measures, then the 36 numeric features.
FEATURE_NAMES = MEASURES + NUMERIC_FEATURES

# Inputs derived from days since last login, left out to measure honest predictive power.
IDLE_DERIVED = (
    "days_since_last_login",
    "recency_score",
    "inactivity_risk",
    "activity_decay",
    "overdue_for_login",
    "risk_inactive",
    "total_risk_flags",
    "high_risk",
)

# Feature-group keywords: a feature belongs to every group with a keyword in its name.
GROUP_KEYWORDS = (
    ("Engagement", ("engagement", "session", "playtime")),
    ("Spending", ("spending", "purchase", "transaction")),
    ("Social", ("social", "friend", "chat")),
    ("Progression", ("level", "achievement", "progression")),
    ("Risk", ("risk", "inactivity")),
    ("Time", ("days", "login", "recency", "decay")),
)


def feature_groups(names=FEATURE_NAMES) -> dict[str, list[str]]:
    """Each group's features, in the order of ``names``."""
    return {g: [n for n in names if any(k in n for k in keys)] for g, keys in GROUP_KEYWORDS}


PREFIX_BITS = 16
# Strata tables up to this many rows are broadcast.
BROADCAST_STRATA_LIMIT = 10000
_NEG_INF_PREFIX = -(2 ** (PREFIX_BITS - 1)) - 1


def _line_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def split_quotas(df: DataFrame, by: str = "segment", test_share: float = 0.2) -> DataFrame:
    """Per stratum: ``lines`` and test ``quota`` (largest remainder, ties by stratum text).

    The arithmetic is exact: the share is a fraction p/q and products are
    38-digit decimals, so the test total ceil(lines * p / q) and the
    per-stratum remainders never round.
    """
    share = Fraction(str(test_share)).limit_denominator(10**9)
    p, q = share.numerator, share.denominator
    dec = "decimal(38,0)"
    strata = materialise(df.groupBy(by).agg(F.count(F.lit(1)).cast(dec).alias("lines")))
    count, lines = strata.agg(F.count(F.lit(1)), F.sum("lines")).first()
    lines = int(lines or 0)
    total = -(-lines * p // q)
    shared = strata.withColumn("base", F.expr(f"(cast({total} as {dec}) * lines) div {max(lines, 1)}").cast(dec))
    shared = shared.withColumn("remainder", F.expr(f"cast({total} as {dec}) * lines - base * {lines}").cast(dec))
    order = [F.desc("remainder"), F.asc_nulls_first(by)]
    if count <= BROADCAST_STRATA_LIMIT:
        placed = shared.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    else:
        placed = number_rows(shared, order, "place")
    shortfall = total - int(shared.agg(F.sum("base")).first()[0] or 0)
    extra = F.when(F.col("place") <= shortfall, 1).otherwise(0)
    return placed.select(
        by,
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("base") + extra).cast("bigint").alias("quota"),
    )


def stratified_split(df: DataFrame, by: str = "segment", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The input lines with a ``split`` column, 'train' or 'test'."""
    cols = list(df.columns)
    keyed = df.withColumn("__h", _line_hash(df, seed)).withColumn(
        "__p", F.shiftright(F.col("__h"), 64 - PREFIX_BITS).cast("int")
    )
    quotas = split_quotas(df, by, test_share)
    per_prefix = keyed.groupBy(by, "__p").agg(F.count(F.lit(1)).alias("in_prefix"))
    upto = Window.partitionBy(by).orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_prefix.withColumn("through", F.sum("in_prefix").over(upto)).withColumn(
        "before", F.col("through") - F.col("in_prefix")
    )
    joined = cum.join(quotas, cum[by].eqNullSafe(quotas[by])).select(cum[by], "__p", "through", "before", "quota")
    boundary = joined.where((F.col("before") < F.col("quota")) & (F.col("through") >= F.col("quota"))).select(
        by, F.col("__p").alias("bp"), (F.col("quota") - F.col("before")).alias("need")
    )
    # Strata with quota 0 get a boundary below every prefix.
    bounds = quotas.join(boundary, quotas[by].eqNullSafe(boundary[by]), "left").select(
        quotas[by].alias("__s"),
        F.coalesce("bp", F.lit(_NEG_INF_PREFIX)).alias("bp"),
        F.coalesce("need", F.lit(0)).alias("need"),
    )
    # One row per stratum, broadcast whole if their number allows it.
    bounds = materialise(bounds)
    if bounds.limit(BROADCAST_STRATA_LIMIT + 1).count() <= BROADCAST_STRATA_LIMIT:
        tagged = keyed.join(F.broadcast(bounds), keyed[by].eqNullSafe(bounds["__s"])).drop("__s")
    else:
        tagged = join_large_table(keyed, bounds, by, "__s").drop("__s")
    decided = tagged.where(F.col("__p") != F.col("bp")).select(
        *cols, F.when(F.col("__p") < F.col("bp"), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )
    rank = F.row_number().over(Window.partitionBy(by).orderBy("__h", *cols))
    ranked = tagged.where(F.col("__p") == F.col("bp")).select(
        *cols, F.when(rank <= F.col("need"), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )
    return decided.unionByName(ranked)


def model_matrix(engineered: DataFrame, target: str = "churned_7day", names=FEATURE_NAMES,
                 key: str = "player_id") -> DataFrame:
    """``key``, the model inputs as doubles in manifest order, and ``label`` (the target)."""
    return engineered.select(
        key, *[F.col(n).cast("double").alias(n) for n in names], F.col(target).cast("int").alias("label")
    )


def impute_zero(df: DataFrame, cols=FEATURE_NAMES) -> DataFrame:
    """Null, NaN and infinite inputs become 0; other values are unchanged."""
    return df.withColumns(
        {c: F.when(missing_or_infinite(F.col(c)), F.lit(0.0)).otherwise(F.col(c)) for c in cols}
    )


def column_medians(df: DataFrame, cols=FEATURE_NAMES, approx: bool = False) -> dict[str, float | None]:
    """Median of each column's present values (NaN and infinities count as missing)."""
    clean = df.select(
        *[F.when(missing_or_infinite(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
          for c in cols]
    )
    quant = approx_quantiles if approx else exact_quantiles
    qs = quant(clean, list(cols), [0.5])
    return {c: qs[(c, 0.5)] for c in cols}


def impute_median(df: DataFrame, cols=FEATURE_NAMES, medians: dict[str, float | None] | None = None,
                  approx: bool = False) -> DataFrame:
    """Missing inputs (null, NaN, +-inf) become the column's median over the table."""
    medians = column_medians(df, cols, approx) if medians is None else medians
    return df.withColumns(
        {
            c: F.when(missing_or_infinite(F.col(c)), F.lit(medians[c]).cast("double")).otherwise(F.col(c))
            for c in cols
        }
    )
