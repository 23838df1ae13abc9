"""Detect refresh runs that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, posexplode, when

from starload.datasets import API_PAGES
from starload.operators.ordering import (
    max_before,
    sort_into_blocks,
    sum_before,
    with_running_aggregates,
)
from starload.plans.extract.fetching import triggered_runs
from starload.sources.landed import Landed


def overlapping_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time interval and same-dataset overlap count of each run that fetched pages.

    A table allows one writer at a time, so overlapping runs must queue. `overtaken_by` is the
    highest later run ID that finished first: loading in completion order would overwrite its data.
    A sweep line avoids a self-join: a run's overlap count is the number of other runs started by
    its end, minus the number that ended before its start.
    """
    landing_zone = Landed(spark, data_dir)
    last_fetches = (
        landing_zone.read(API_PAGES)
        .groupBy("run_id")
        .agg(F.max("fetched_at").alias("last_page"))
    )
    interval = array("requested_at", greatest("requested_at", "last_page"))
    runs = triggered_runs(landing_zone).join(last_fetches, "run_id")
    events = runs.select(
        "run_id", "dataset", posexplode(interval).alias("ends", "moment")
    )

    run_id = col("run_id")
    is_end = col("ends") == 1
    running_counts = with_running_aggregates(
        sort_into_blocks(events, ["dataset", "moment", "ends", run_id]),
        within=["dataset"],
        order=["place_in_block"],
        begun=sum_before(1 - col("ends")),
        ended=sum_before(col("ends")),
        highest_ended=max_before(when(is_end, run_id)),
    )
    overlap_contribution = when(is_end, col("begun") - 1).otherwise(-col("ended"))
    max_ended_id = col("highest_ended")
    return running_counts.groupBy(run_id, "dataset").agg(
        F.min("moment").alias("requested_at"),
        F.max("moment").alias("finished_at"),
        F.sum(overlap_contribution).alias("concurrent_runs"),
        F.max(when(is_end & (max_ended_id > run_id), max_ended_id)).alias(
            "overtaken_by"
        ),
    )
