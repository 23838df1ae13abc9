"""Data profiling and pre-load validation for landing zone feeds.

All checks count duplicate copies of a record once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from starload.datasets import (
    DATASETS,
    FACILITY,
    GENERATOR,
    FACILITY_DIM,
    GENERATOR_FACT,
    DatasetSpec,
)
from starload.functions.casts import parse_outage, parse_period
from starload.operators.constraints import (
    primary_key_violation,
    find_orphan_rows,
    find_length_violations,
)
from starload.operators.merging import union_by_name
from starload.operators.modelling import to_gold_columns
from starload.sources.landed import Landed

_PLANT_DATASETS = (FACILITY, GENERATOR)
_PARSERS = {"period": parse_period, "outage": parse_outage}


def _check_each_feed(
    landing_zone: Landed,
    datasets: Sequence[DatasetSpec],
    check: Callable[[DataFrame, DatasetSpec], DataFrame],
) -> DataFrame:
    """Apply `check` to each dataset's feed and union the results, adding a `feed` name column."""
    findings = {
        dataset.feed.name: check(landing_zone.read(dataset.feed), dataset)
        for dataset in datasets
    }
    return union_by_name(
        df.select(lit(feed_name).alias("feed"), "*")
        for feed_name, df in findings.items()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete or duplicate primary keys in each feed."""

    def find_key_violations(feed: DataFrame, dataset: DatasetSpec) -> DataFrame:
        key = dataset.fact.key
        return (
            to_gold_columns(feed)
            .groupBy(*key)
            .agg(count_distinct("seq").alias("records"), F.max("seq").alias("last_seq"))
            .withColumn("problem", primary_key_violation(key, col("records")))
            .dropna(subset="problem")
        )

    findings = _check_each_feed(Landed(spark, data_dir), DATASETS, find_key_violations)
    return findings.select(
        "feed", *GENERATOR_FACT.key, "problem", "records", "last_seq"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's plant ids that are missing from the dimension, with their date ranges."""
    landing_zone = Landed(spark, data_dir)
    records = _check_each_feed(
        landing_zone,
        _PLANT_DATASETS,
        lambda feed, _: feed.select(
            "seq", "period", col("facility").alias("facility_id")
        ),
    )
    orphans = to_gold_columns(
        find_orphan_rows(records, landing_zone.read(FACILITY_DIM))
    )
    return orphans.groupBy("feed", "facility_id").agg(
        count_distinct("seq").alias("records"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids, unit labels and names that exceed the gold tables' length limits."""
    findings = _check_each_feed(
        Landed(spark, data_dir),
        _PLANT_DATASETS,
        lambda feed, dataset: find_length_violations(feed, dataset.max_lengths, "seq"),
    )
    return findings.distinct()


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw period and outage values that fail to cast, with a record count for each."""
    landing_zone = Landed(spark, data_dir)
    records = _check_each_feed(
        landing_zone, DATASETS, lambda feed, _: feed.select("seq", *_PARSERS)
    )
    cast_failures = [
        struct(
            lit(name).alias("column_name"),
            when(parse(col(name)).isNull(), col(name)).alias("raw_value"),
        )
        for name, parse in _PARSERS.items()
    ]
    return (
        records.select("feed", "seq", inline(array(*cast_failures)))
        .dropna(subset="raw_value")
        .groupBy("feed", "column_name", "raw_value")
        .agg(count_distinct("seq").alias("records"), F.min("seq").alias("first_seq"))
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum length and mode."""

    def count_values(feed: DataFrame, dataset: DatasetSpec) -> DataFrame:
        column_names = _text_columns(dataset)
        unpivoted = (
            feed.select("seq", *column_names)
            .distinct()
            .unpivot([], column_names, "column_name", "value")
        )
        return unpivoted.groupBy("column_name", "value").count()

    value, count = col("value"), col("count")
    sort_key = struct((-count).alias("negated_count"), value)
    profiles = (
        _check_each_feed(Landed(spark, data_dir), DATASETS, count_values)
        .groupBy("feed", "column_name")
        .agg(
            F.sum(count).alias("records"),
            F.sum(when(value.isNull(), count)).alias("null_values"),
            F.sum(when(trim(value) == "", count)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), sort_key)).alias("top"),
        )
    )
    # An empty feed has no values to count, but its columns are still listed.
    column_structs = [
        struct(lit(dataset.feed.name).alias("feed"), lit(name).alias("column_name"))
        for dataset in DATASETS
        for name in _text_columns(dataset)
    ]
    columns_df = spark.tvf.inline(array(*column_structs))
    count_columns = ("records", "null_values", "blank_values", "distinct_values")
    return columns_df.join(profiles, columns_df.columns, "left").select(
        *columns_df.columns,
        *[zeroifnull(name).alias(name) for name in count_columns],
        "max_length",
        col("top.value").alias("top_value"),
        (-col("top.negated_count")).alias("top_count"),
    )


def _text_columns(dataset: DatasetSpec) -> list[str]:
    return [
        name
        for name, data_type in dataset.feed.columns.items()
        if data_type == "string"
    ]
