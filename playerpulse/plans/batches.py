"""What submitted batches tell: faults that occur together, and changes since a player's last request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import rules
from playerpulse.functions.validation import VALIDATED_FIELDS, record_errors
from playerpulse.sources.tables import batch_requests_in, score_requests_in

# ---------------------------------------------------------------- faults that occur together


def field_masks(records: DataFrame) -> DataFrame:
    """client, ``fields`` and ``records``: how often exactly these fields fail, one bit each, in rule order."""
    bits = F.create_map(*[F.lit(x) for i, name in enumerate(VALIDATED_FIELDS) for x in (name, 1 << i)])
    mask = F.aggregate(record_errors(F.col("record")), F.lit(0), lambda total, name: total + bits[name])
    return records.groupBy("client", mask.alias("fields")).agg(F.count(F.lit(1)).alias("records"))


def failing_sets(masks: DataFrame) -> DataFrame:
    """Every set of two or more fields that fail together, per client, with its number of records and lift.

    Records are first counted by their exact set, of which a client has at most
    4,096 however many records it sends; only those counts are spread over the
    subsets.
    """
    n = len(VALIDATED_FIELDS)
    subsets = F.filter(F.sequence(F.lit(0), F.lit(2**n - 1)), lambda part: part.bitwiseAND(F.col("fields")) == part)
    sums = masks.select("client", "records", F.explode(subsets).alias("part")).groupBy("client", "part").agg(
        F.sum("records").alias("records"))
    single = F.bit_count("part") <= 1
    # The empty set counts all records. One row per client, with at most one entry per field.
    alone = sums.where(single).groupBy("client").agg(F.map_from_entries(F.collect_list(F.struct("part", "records"))).alias("alone"))
    sets = sums.where(~single).alias("s").join(alone.alias("a"), F.expr("s.client <=> a.client")).select("s.*", "alone")
    total = F.col("alone")[0].cast("double")
    expected = F.lit(1.0)
    for i in range(n):
        expected = expected * F.when(F.col("part").bitwiseAND(1 << i) != 0, F.col("alone")[1 << i] / total).otherwise(1.0)
    names = F.array_compact(F.array(*[F.when(F.col("part").bitwiseAND(1 << i) != 0, name) for i, name in enumerate(VALIDATED_FIELDS)]))
    return sets.select("client", F.array_join(names, ",").alias("fields"), "records", (F.col("records") / total / expected).alias("lift"))


def rejection_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the record fields that fail validation together, and how much more often than chance."""
    records = batch_requests_in(spark, data_dir).select("client", F.explode("players").alias("record"))
    return failing_sets(field_masks(records))


# ---------------------------------------------------------------- changes since the last request

#: Requests of one player are searched in stretches of this many seconds, so that a busy account is spread over tasks.
STRETCH_SECONDS = 3600


def last_before(records: DataFrame, requests: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``records`` (player_id, at) with ``last``: the player's latest row of ``requests`` strictly before ``at``.

    ``requests`` holds player_id, ``at`` and ``last``, a struct that starts with a
    key that tells rows of equal time apart; the largest wins. Time is cut into
    stretches. A record looks within its own stretch, and else takes the last
    request of the player's latest earlier stretch, of which there is one row each.
    """
    stretch = F.floor(F.col("at").cast("double") / stretch_seconds)
    asked = records.withColumn("stretch", stretch)
    seen = requests.where("player_id is not null").withColumn("stretch", stretch)
    events = asked.withColumn("last", F.lit(None).cast(requests.schema["last"].dataType)).withColumn("asks", F.lit(1))
    events = events.unionByName(seen.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    # At equal times, records come before requests, and requests in the order of their keys.
    order = Window.partitionBy("player_id", "stretch").orderBy("at", F.desc("asks"), "last")
    told = events.withColumns({
        "last": F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "ends": F.lead("asks").over(order).isNull()})
    within = told.where("asks = 1").drop("asks", "ends")
    # The row that ends a stretch holds its last request. A maximum of structs would sort all requests once more to find it.
    before = Window.partitionBy("player_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = told.where("ends").select("player_id", "stretch", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return within.join(carried, ["player_id", "stretch"], "left").withColumn(
        "last", F.coalesce("last", "carried")).drop("carried", "stretch")


def _judged(df: DataFrame, *keep: Column | str) -> DataFrame:
    """``keep`` columns, the record's fields as ``fields``, its rule-based churn score and its risk tier."""
    score = rules.rule_churn_score()
    return df.select(*keep, F.struct(*VALIDATED_FIELDS).alias("fields"), score.alias("churn_score"),
                     rules.risk_level(score).alias("risk_level"))


def batch_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid batch record, the fields, churn score and risk tier since the player's last valid request."""
    batches = batch_requests_in(spark, data_dir)
    records = batches.select("batch_id", "submitted_at", F.posexplode("players").alias("at", "record"))
    valid = records.where(F.size(record_errors(F.col("record"))) == 0)
    judged = _judged(valid.select("batch_id", (F.col("at") + 1).alias("position"), "submitted_at", "record.*"),
                     "batch_id", "position", "player_id", F.col("submitted_at").alias("at"))
    known = judged.where("player_id is not null")
    requests = score_requests_in(spark, data_dir).where(F.size(record_errors()) == 0)
    # Only players who occur in a batch matter.
    requests = requests.join(known.select("player_id").distinct(), "player_id", "left_semi")
    seen = _judged(requests, "player_id", F.col("received_at").alias("at"), "request_id").select(
        "player_id", "at", F.struct("request_id", F.col("at").alias("received_at"), "churn_score", "risk_level", "fields").alias("last"))
    none = F.lit(None).cast(seen.schema["last"].dataType)
    found = last_before(known, seen).unionByName(judged.where("player_id is null").withColumn("last", none))
    changed = F.array_compact(F.array(*[F.when(F.col("fields")[f] != F.col("last.fields")[f], f) for f in VALIDATED_FIELDS]))
    return found.select(
        "batch_id", "position", "player_id", "churn_score", "risk_level",
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in ("request_id", "received_at", "churn_score", "risk_level")],
        F.when(F.col("last").isNotNull(), changed).alias("changed_fields"))
