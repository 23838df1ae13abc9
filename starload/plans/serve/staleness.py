"""Measure how far the served fact tables lagged behind their feeds at the time of each request.

Requests are never joined to readings. Instead, each record that becomes the latest for its key
produces a delta to the missing and outdated row counts. Deltas and requests are merged into one
timeline per selection (dataset and filters), and each request takes the running totals as of its
timestamp.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from starload.datasets import (
    DATA_REQUESTS,
    DATASET_NAMES,
    DATASETS,
    GENERATOR_KEY,
    DatasetSpec,
)
from starload.operators.joins import salted_join
from starload.operators.merging import latest_per_key, union_by_name
from starload.operators.modelling import conform_to_silver, filter_complete_keys
from starload.operators.ordering import (
    max_before,
    sort_into_blocks,
    sum_before,
    with_running_aggregates,
)
from starload.plans.serve.batch import VALID, validate_requests
from starload.sources.landed import Landed
from starload.storage.scratch import materialize


def request_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fact table request, count the readings received by then that were missing or outdated.

    `newest_period` is the latest period received as of the request. Pagination is ignored.
    """
    landing_zone = Landed(spark, data_dir)
    no_paging = lit(None).cast("bigint")
    unpaged_requests = landing_zone.read(DATA_REQUESTS).withColumns(
        {"row_limit": no_paging, "row_offset": no_paging}
    )
    requests = (
        validate_requests(unpaged_requests)
        .filter((col("verdict") == VALID) & col("dataset").isin(*DATASET_NAMES))
        .select(
            "request_id",
            struct("dataset", "period", "facility_id").alias("selection"),
            col("requested_at").alias("moment"),
        )
    )
    changes = _changes(
        union_by_name(
            _compare_feed_to_fact(landing_zone, dataset, requests)
            for dataset in DATASETS
        )
    )
    deltas = materialize(
        _steps(changes, requests.select("selection").distinct()), "steps"
    )

    # Deltas have a null request id, so they sort before requests with the same timestamp.
    timeline = sort_into_blocks(
        union_by_name([deltas, requests]), ["selection", "moment", "request_id"]
    )
    aggregates = {
        "missing_rows": sum_before(col("missing")),
        "outdated_rows": sum_before(col("outdated")),
        "newest_period": max_before(col("period")),
    }
    running_totals = with_running_aggregates(
        timeline, ["selection"], ["place_in_block"], **aggregates
    )
    return running_totals.dropna(subset="request_id").select("request_id", *aggregates)


def _compare_feed_to_fact(
    landing_zone: Landed, dataset: DatasetSpec, requests: DataFrame
) -> DataFrame:
    """Return the latest `seq` per `reading` and `moment`, flagging missing or outdated fact rows.

    Records received before the first request are clamped to its timestamp. Records received after
    the last request are ignored.
    """
    first_request_at, last_request_at = (
        requests.agg(agg_fn("moment")).scalar() for agg_fn in (F.min, F.max)
    )
    key = dataset.fact.key
    received_at = col("received_at")
    records = filter_complete_keys(
        conform_to_silver(landing_zone.read(dataset.feed)), dataset
    ).filter(received_at <= last_request_at)
    records = records.select(
        *key, "seq", "outage", greatest(received_at, first_request_at).alias("moment")
    )
    fact = landing_zone.read(dataset.fact).select(
        *key, struct("outage").alias("served")
    )
    latest_records = latest_per_key(records, [*key, "moment"], ["seq"])
    # Disable broadcast: millions of readings compress to a few megabytes, which Spark would broadcast.
    joined = salted_join(
        latest_records, fact, key, "left", records, may_broadcast=False
    )

    id_columns = [
        (col(name) if name in key else lit(None).cast("string")).alias(name)
        for name in GENERATOR_KEY
    ]
    is_missing = col("served").isNull()
    outage_differs = ~col("outage").eqNullSafe(col("served.outage"))
    return joined.select(
        struct(lit(dataset.name).alias("dataset"), "period", *id_columns).alias(
            "reading"
        ),
        "moment",
        "seq",
        is_missing.cast("int").alias("missing"),
        (~is_missing & outage_differs).cast("int").alias("outdated"),
    )


def _changes(comparisons: DataFrame) -> DataFrame:
    """Return count deltas for records that supersede all earlier records of the same reading."""
    count_columns = ("missing", "outdated")
    previous = col("previous")
    history = sort_into_blocks(
        materialize(comparisons, "compared"), ["reading", "moment"]
    )
    previous_latest = max_before(struct("seq", *count_columns))
    history = with_running_aggregates(
        history, ["reading"], ["place_in_block"], previous=previous_latest
    )
    updates = history.filter(previous.isNull() | (col("seq") > previous["seq"]))
    deltas = [
        (col(name) - zeroifnull(previous[name])).alias(name) for name in count_columns
    ]
    return updates.select("reading.*", "moment", *deltas)


def _steps(changes: DataFrame, selections: DataFrame) -> DataFrame:
    """Sum the deltas in `changes` per `moment` for each of the `selections` they match."""
    filter_options = [
        [when(lit(enabled), col(name)).alias(name) for enabled in (True, False)]
        for name in ("period", "facility_id")
    ]
    selection_keys = array(
        *[struct("dataset", *filters) for filters in product(*filter_options)]
    )
    deltas = changes.withColumn("selection", explode(array_distinct(selection_keys)))
    aggregated = deltas.groupBy("selection", "moment").agg(
        F.sum("missing").alias("missing"),
        F.sum("outdated").alias("outdated"),
        F.max("period").alias("period"),
    )
    return aggregated.join(
        materialize(selections, "selections"), "selection", "left_semi"
    )
