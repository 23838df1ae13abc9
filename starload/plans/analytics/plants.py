"""Plant name history and entity resolution across plant ids that share a name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, zeroifnull

from starload.datasets import (
    FACILITY,
    GENERATOR,
    GOLD_COLUMN_NAMES,
    FACILITY_FACT,
    FACILITY_DIM,
)
from starload.functions.text import normalize_text
from starload.operators.components import find_connected_components
from starload.operators.joins import salted_join
from starload.operators.merging import latest_per_key, union_by_name
from starload.operators.modelling import filter_complete_keys
from starload.operators.series import daily_window
from starload.sources.landed import Landed
from starload.storage.scratch import materialize


def plant_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each plant's reported names, with their validity dates."""
    name = col("plant_name")
    plant_window = daily_window(FACILITY_DIM.key)
    records = filter_complete_keys(
        Landed(spark, data_dir).read(FACILITY.feed), FACILITY
    ).filter(name != "")
    daily_names = latest_per_key(
        records.select(*FACILITY_FACT.key, name, "seq"), FACILITY_FACT.key, ["seq"]
    )
    versions = (
        daily_names.withColumn(
            "renamed", ~name.eqNullSafe(lag(name).over(plant_window))
        )
        .withColumn("version_no", count_if("renamed").over(plant_window).cast("int"))
        .groupBy("facility_id", "version_no", name)
        .agg(F.min("period").alias("valid_from"), count("*").alias("named_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("facility_id").orderBy("version_no")
    )
    return versions.select(
        "facility_id",
        "version_no",
        name,
        "valid_from",
        valid_to.alias("valid_to"),
        "named_days",
    )


def plant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plant ids linked transitively by shared names, ignoring case and padding."""
    landing_zone = Landed(spark, data_dir)
    facility_id = col("facility_id")
    name = col("name")
    raw_names = union_by_name(
        landing_zone.read(spec)
        .withColumnsRenamed(GOLD_COLUMN_NAMES)
        .select(*FACILITY_DIM.columns)
        for spec in (FACILITY_DIM, FACILITY.feed, GENERATOR.feed)
    )
    raw_names = raw_names.filter(facility_id != "").distinct()
    names = raw_names.select(
        facility_id, normalize_text(col("plant_name")).alias("name")
    )
    names = materialize(names, "names")

    # Link each plant to the lowest id with the same name, connecting them all without a self-join.
    named_plants = names.filter(name != "")
    min_id_per_name = named_plants.groupBy(name).agg(F.min(facility_id).alias("parent"))
    edges = salted_join(named_plants, min_id_per_name, ["name"]).filter(
        facility_id != col("parent")
    )
    components = find_connected_components(
        edges.withColumnRenamed("facility_id", "node")
    )

    members = components.withColumnsRenamed(
        {"node": "facility_id", "parent": "group_id"}
    )
    member_counts = members.groupBy("group_id").agg(count("*").alias("others"))
    plants = names.select(facility_id).distinct().join(members, "facility_id", "left")
    plants = plants.withColumn("group_id", coalesce("group_id", facility_id))
    return salted_join(
        plants, member_counts, ["group_id"], "left", counted_in=members
    ).select(facility_id, "group_id", (zeroifnull("others") + 1).alias("group_size"))
