"""Request streams: results equal the batch result across stops and restarts."""

import os

from pyspark.sql import functions as F

from oracle import compare, reference_sql
from playerpulse.plans import streams
from playerpulse.sources.tables import score_requests_in
from playerpulse.streaming import requests as rq


def write_parts(spark, small_dir, folder, cuts):
    """Write the request table as consecutive files split at row positions ``cuts``.

    Each file after the first repeats the previous file's last line, so a
    retried copy arrives after a restart.
    """
    requests = score_requests_in(spark, small_dir).withColumn("__pos", F.monotonically_increasing_id())
    rows = requests.count()
    bounds = [0] + cuts + [rows]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        start = max(lo - 1, 0)
        part = requests.orderBy("__pos").limit(hi).exceptAll(requests.orderBy("__pos").limit(start))
        path = os.path.join(folder, f"part{i}")
        part.drop("__pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, path, target, name):
    spark.read.parquet(path).coalesce(1).write.parquet(os.path.join(target, name))


def test_aggregates_survive_restart(spark, small_dir, scratch):
    parts = write_parts(spark, small_dir, f"{scratch}/parts", [700])
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    monitor, tiers = rq.StreamPaths(f"{scratch}/monitor"), rq.StreamPaths(f"{scratch}/tiers")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(inbox, f"p{i}-{f}"))
        rq.start_monitor(rq.read_request_stream(spark, inbox), monitor).awaitTermination()
        rq.start_tier_counts(rq.read_request_stream(spark, inbox), tiers).awaitTermination()
    hourly = rq.latest_rows(rq.read_batches(spark, monitor.output("updates"), streams.MONITOR_SCHEMA, True),
                            ["window_start"])
    assert compare(hourly, reference_sql("stream_request_monitor"), small_dir) == []
    partials = rq.read_batches(spark, tiers.output("updates"), streams.PARTIALS_SCHEMA, True)
    counts = rq.tier_counts(rq.latest_rows(partials, ["segment", "risk_level", "player_id"]))
    assert compare(counts, reference_sql("stream_risk_tier_counts"), small_dir) == []
