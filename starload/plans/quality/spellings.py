"""Checks for inconsistent plant ids, unit labels and units of measure in the source data.

Loads compare strings exactly and never convert units. A spelling variant therefore creates a
separate plant or unit, and a value in kilowatts is overstated by a factor of 1,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from starload.datasets import (
    DATASETS,
    FACILITY,
    GENERATOR,
    GOLD_COLUMN_NAMES,
    FACILITY_DIM,
    GENERATOR_KEY,
    DatasetSpec,
)
from starload.functions.text import normalize_text, null_if_empty
from starload.functions.values import first_matching_label
from starload.operators.constraints import find_orphan_rows
from starload.operators.joins import salted_join
from starload.operators.merging import latest_per_key, union_by_name
from starload.operators.modelling import (
    conform_to_silver,
    filter_complete_keys,
    filter_loadable_rows,
)
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

ASSUMED_UNITS = "megawatts"

# Conversion factors from each recognised unit of power to megawatts.
MEGAWATTS_PER = {
    "kilowatts": 0.001,
    "kw": 0.001,
    "megawatts": 1.0,
    "mw": 1.0,
    "gigawatts": 1000.0,
    "gw": 1000.0,
}


def match_unknown_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known id for each reported plant id that is missing from the dimension.

    A known id matches by 'spelling' if it differs only in case, padding or leading zeros, or
    failing that by 'name' if it has the unknown id's most frequent name. If there are several
    `candidates`, the smallest id is suggested. An id with no match is most likely a new plant.
    """
    landing_zone = Landed(spark, data_dir)
    plants = landing_zone.read(FACILITY_DIM)
    normalised_name = null_if_empty(normalize_text(col("plant_name")))
    feeds = union_by_name(
        landing_zone.read(dataset.feed) for dataset in (FACILITY, GENERATOR)
    )
    reported_plants = (
        feeds.withColumnsRenamed(GOLD_COLUMN_NAMES)
        .groupBy(*FACILITY_DIM.columns)
        .count()
    )
    unknown_plants = (
        find_orphan_rows(reported_plants, plants)
        .groupBy("facility_id", normalised_name.alias("name"))
        .agg(F.sum("count").alias("feed_rows"))
        .groupBy("facility_id")
        .agg(
            F.sum("feed_rows").alias("feed_rows"), _most_frequent("name").alias("name")
        )
        .withColumn("spelling", _normalise_id(col("facility_id")))
    )
    matched = unknown_plants = materialize(unknown_plants, "unknown-plants")
    match_keys = {
        "spelling": _normalise_id(col("facility_id")),
        "name": normalised_name,
    }
    for key, key_expr in match_keys.items():
        match = struct(F.min("facility_id").alias("id"), count("*").alias("candidates"))
        candidates = plants.groupBy(key_expr.alias(key)).agg(match.alias(f"by_{key}"))
        matched = salted_join(
            matched, candidates, [key], "left", counted_in=unknown_plants
        )
    best_match = coalesce(*[f"by_{key}" for key in match_keys])
    return matched.select(
        "facility_id",
        "feed_rows",
        best_match["id"].alias("suggested_id"),
        first_matching_label(
            {key: col(f"by_{key}").isNotNull() for key in match_keys}
        ).alias("matched_by"),
        zeroifnull(best_match["candidates"]).alias("candidates"),
    )


def unit_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit labels that are spelling variants of a more frequent label at the same plant.

    Labels are equivalent if they differ only in case, padding, leading zeros or a 'unit' prefix.
    """
    join_key = ["facility_id", "number"]
    label_stats = (
        filter_complete_keys(Landed(spark, data_dir).read(GENERATOR.feed), GENERATOR)
        .groupBy(*GENERATOR_KEY)
        .agg(
            count("*").alias("feed_rows"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .withColumn(
            "number", _normalise_id(regexp_replace("generator", r"\A *(?i:unit)", ""))
        )
    )
    label_stats = materialize(label_stats, "spellings")
    canonical_labels = label_stats.groupBy(*join_key).agg(
        _most_frequent("generator").alias("usual_label")
    )
    variants = label_stats.join(canonical_labels, join_key).filter(
        col("generator") != col("usual_label")
    )
    return variants.select(
        *GENERATOR_KEY, "usual_label", "feed_rows", "first_period", "last_period"
    )


def outage_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feed's records not marked 'megawatts' and the error from loading them as MW.

    Only the latest valid record per key is counted, as in a load. `excess_mw` is null where the
    unit is missing or not recognised.
    """
    landing_zone = Landed(spark, data_dir)
    outage_units = col("outage_units")

    def find_unit_mismatches(dataset: DatasetSpec) -> DataFrame:
        records = filter_complete_keys(
            filter_loadable_rows(
                conform_to_silver(landing_zone.read(dataset.feed)), dataset
            ),
            dataset,
        )
        key = dataset.fact.key
        is_mismatch = ~outage_units.eqNullSafe(ASSUMED_UNITS)
        records = records.select(*key, "seq", outage_units, "outage")
        candidates = salted_join(
            records,
            records.filter(is_mismatch).select(*key).distinct(),
            key,
            "left_semi",
        )
        mismatches = latest_per_key(candidates, key, ["seq"]).filter(is_mismatch)
        return mismatches.select(
            lit(dataset.feed.name).alias("feed"), outage_units, "outage"
        )

    conversion_factor = coalesce(
        *[
            when(normalize_text(outage_units) == name, mw)
            for name, mw in MEGAWATTS_PER.items()
        ]
    )
    return (
        union_by_name(map(find_unit_mismatches, DATASETS))
        .groupBy("feed", outage_units)
        .agg(count("*").alias("records"), F.sum("outage").alias("loaded_mw"))
        .withColumn("excess_mw", col("loaded_mw") * (1 - conversion_factor))
    )


def _normalise_id(identifier: Column) -> Column:
    return regexp_replace(normalize_text(identifier), r"(?s)\A0+(.)", "$1")


def _most_frequent(column: str) -> Column:
    """Return the non-null value with the most `feed_rows`, breaking ties by smallest value."""
    sort_key = struct(-col("feed_rows"), column)
    return F.min(when(col(column).isNotNull(), sort_key))[column]
