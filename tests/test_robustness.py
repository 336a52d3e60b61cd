"""Late and split inputs, missing groups and odd values."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import player, players
from oracle import compare, reference_sql
from playerpulse.functions import rules
from playerpulse.operators import evaluate as ev
from playerpulse.operators.quantiles import exact_quantiles
from playerpulse.plans import cleanup, streams
from playerpulse.plans.training import training_run
from playerpulse.schema import PLAYERS_SCHEMA
from playerpulse.sources.tables import read_players, score_requests_in, write_players


def test_request_table_stored_as_folder(spark, small_dir, scratch):
    score_requests_in(spark, small_dir).repartition(4).write.parquet(f"{scratch}/score_requests.parquet")
    assert compare(streams.stream_request_monitor(spark, scratch), reference_sql("stream_request_monitor"), small_dir) == []
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        streams.stream_request_monitor(spark, f"{scratch}/nowhere")


def test_horizons_without_scored_lines_have_rows(spark):
    none = spark.createDataFrame([("7day", 1, 0.5)], "horizon string, label int, score double")
    auc = {r.horizon: (r.positives, r.negatives, r.roc_auc) for r in ev.roc_auc(none).collect()}
    assert auc == {"7day": (1, 0, None), "30day": (0, 0, None)}
    sweep = ev.threshold_sweep(none).groupBy("horizon").agg(F.count("*"), F.sum("tp"), F.sum("tn")).collect()
    assert {r[0]: tuple(r[1:]) for r in sweep} == {"7day": (19, 9, 0), "30day": (19, 0, 0)}


def test_csv_keeps_text_that_looks_like_null(spark, scratch):
    rows = [player(player_id=p) for p in ("\\N", "\\\\N", "\\", "N", "a\\N")] + [player(player_id="P", segment=None)]
    write_players(spark.createDataFrame(rows, PLAYERS_SCHEMA), f"{scratch}/csv")
    back = read_players(spark, f"{scratch}/csv", fmt="csv")
    assert sorted(r.player_id for r in back.collect()) == sorted(r[0] for r in rows)
    assert back.where("segment is null").count() == 1


def test_changed_players_start_a_new_training_run(spark, scratch):
    table = f"{scratch}/players.parquet"
    players(spark, [{}]).write.parquet(table)
    first = training_run(spark, scratch)
    assert training_run(spark, scratch) is first
    players(spark, [{}, {}]).write.mode("overwrite").parquet(table)
    assert training_run(spark, scratch) is not first


def test_exact_quantiles_when_brackets_miss(spark):
    values = np.random.default_rng(3).exponential(size=4000).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.1, 0.5, 0.75, 0.99]
    for accuracy in (10000, 3):
        found = exact_quantiles(df, ["x"], probs, accuracy=accuracy)
        assert [found["x", q] for q in probs] == pytest.approx(np.quantile(values, probs).tolist(), abs=1e-12)


def test_segment_spellings_and_column_dictionary(spark, small_dir, scratch):
    report = {(r.source, r.segment_text): r.suggested_segment for r in
              cleanup.segment_text_cleanup_report(spark, small_dir).collect()}
    assert report["players", "hardcore"] == "Hardcore" and report["score_requests", "Premium"] is None
    columns = cleanup.player_column_dictionary(spark, small_dir).orderBy("position").collect()
    assert [c.column_name for c in columns] == PLAYERS_SCHEMA.fieldNames()
    assert len({c.description for c in columns}) == 17
    assert columns[0].missing_lines == 0
    assert json.dumps([c.data_type for c in columns]).count("double") == 5


def test_derived_counts_take_any_number(spark):
    spends = {1e12: 2**31 - 1, float("inf"): 2**31 - 1, -1e12: 1, -20.0: 1, 0.0: 0, 31.0: 2, None: None}
    hours = {1e300: 100, float("inf"): 100, -1e12: -(2**31), 9.0: 4, None: None}
    rows = [dict(player_id=str(i), total_spending_usd=s) for i, s in enumerate(spends)]
    found = players(spark, rows).select("player_id", rules.derived_purchases_count().alias("n")).collect()
    assert {int(r.player_id): r.n for r in found} == dict(enumerate(spends.values()))
    rows = [dict(player_id=str(i), total_playtime_hours=h) for i, h in enumerate(hours)]
    found = players(spark, rows).select("player_id", rules.derived_level_reached().alias("n")).collect()
    assert {int(r.player_id): r.n for r in found} == dict(enumerate(hours.values()))
