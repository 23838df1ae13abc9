"""Approximate aggregations using sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    to_json,
    xxhash64,
    year,
    zeroifnull,
)

from starload.datasets import (
    DATA_REQUESTS,
    GENERATOR,
    FACILITY_DIM,
    GENERATOR_KEY,
    GENERATOR_FACT,
    TableSpec,
)
from starload.functions.casts import parse_outage, parse_period
from starload.functions.values import any_of, month_start
from starload.operators.merging import union_by_name
from starload.operators.modelling import filter_complete_keys
from starload.operators.sampling import stratified_sample
from starload.operators.series import filter_positive_outages
from starload.plans.serve.batch import with_defaults
from starload.sources.landed import Landed
from starload.storage.warehouse import Warehouse

# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
_CARDINALITY_KEYS = {
    "plants": FACILITY_DIM.key,
    "units": GENERATOR_KEY,
    "fact_keys": GENERATOR_FACT.key,
}

FEED_SKETCHES = TableSpec(
    "unit_feed_sketches",
    {
        "period_year": "int",
        "period_month": "int",
        "feed_rows": "bigint",
        **dict.fromkeys(_CARDINALITY_KEYS, "binary"),
    },
)

# The rank error is at most 1 / accuracy, as a fraction of the reading count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep the frequent-items count error below 0.03% of all requests.
_TRACKED_REQUESTS = 10_000
_COUNT_ERROR = 0.0003


def approx_feed_cardinality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct plants, units and fact keys in the unit feed per month, year and overall.

    Stores one HyperLogLog sketch per month and measure, and derives all estimates from those alone.
    """
    records = filter_complete_keys(
        Landed(spark, data_dir).read(GENERATOR.feed), GENERATOR
    )
    by_month = records.groupBy(
        year("period").alias("period_year"), month("period").alias("period_month")
    )
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION).alias(name)
        for name, columns in _CARDINALITY_KEYS.items()
    ]
    table = Warehouse(spark, target).report(FEED_SKETCHES)
    table.overwrite(by_month.agg(count("*").alias("feed_rows"), *sketches))

    stored_sketches = table.read()
    date_parts = ["period_year", "period_month"]
    estimates = [
        _estimate_cardinality(hll_union_agg(name)).alias(name)
        for name in _CARDINALITY_KEYS
    ]
    feed_rows = zeroifnull(F.sum("feed_rows")).alias("feed_rows")
    grouping_sets = [date_parts, date_parts[:1], []]
    return union_by_name(
        stored_sketches.groupBy(*keys).agg(feed_rows, *estimates)
        for keys in grouping_sets
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so that the
    # estimate depends only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_outage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of unit outages, per month and overall."""
    quantiles = percentile_approx(
        "outage", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_positive_outages(Landed(spark, data_dir).read(GENERATOR_FACT))
        .withColumn("month_start", month_start(col("period")))
        .rollup("month_start")
        .agg(
            count("*").alias("readings"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_hot_requests(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the dataset and filter combinations that account for at least `share` of all requests.

    There are no false negatives, but combinations just below the threshold may be included. The
    long tail of rare combinations is never shuffled.
    """
    min_share = share - _COUNT_ERROR
    if min_share * _TRACKED_REQUESTS < 1:
        raise ValueError(
            f"a share of {share} is too small to tell from the sketch's error"
        )
    columns = ("dataset", "period", "facility_id")
    top_k = call_function(
        "approx_top_k",
        to_json(array(*columns)),
        lit(math.ceil(1 / min_share)),
        lit(_TRACKED_REQUESTS),
    )
    return (
        with_defaults(Landed(spark, data_dir).read(DATA_REQUESTS))
        .agg(top_k.alias("frequent"), count("*").alias("all"))
        .select("all", inline("frequent"))
        .filter(col("count") >= min_share * col("all"))
        .withColumn("values", from_json("item", "array<string>"))
        .select(
            *[col("values")[index].alias(name) for index, name in enumerate(columns)],
            col("count").alias("requests"),
        )
    )


def estimate_defect_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.2
) -> DataFrame:
    """Estimate the defect rate of unit records per month received, using a stratified sample.

    A record is defective if its period, plant, unit or outage is missing or cannot be parsed.
    """
    required_values = [
        parse_period(col("period")),
        col("facility"),
        col("generator"),
        parse_outage(col("outage")),
    ]
    feed = Landed(spark, data_dir).read(GENERATOR.feed)
    records = feed.select(
        month_start(col("received_at")).alias("month_start"),
        "seq",
        any_of([value.isNull() for value in required_values])
        .cast("int")
        .alias("defective"),
    )
    return (
        stratified_sample(records, "month_start", "seq", rate)
        .groupBy("month_start", "records")
        .agg(count("*").alias("sampled"), avg("defective").alias("defect_rate"))
    )
