"""Full loads of the gold star schema from the landing zone feeds."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from starload.datasets import (
    DATASETS,
    FACILITY,
    GENERATOR,
    GOLD_TABLES,
    FACILITY_FACT,
    FACILITY_DIM,
    GENERATOR_FACT,
    DatasetSpec,
    TableSpec,
)
from starload.functions.values import finite_or_null
from starload.operators.constraints import ConstraintError, filter_valid_rows
from starload.operators.merging import latest_per_key, union_by_name, upsert
from starload.operators.modelling import (
    build_dimension,
    build_fact,
    conform_to_silver,
    filter_loadable_rows,
    to_gold_columns,
)
from starload.operators.validation import record_fault
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.publishing import replace_facts, resume_load
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.warehouse import Warehouse

SKIPPED_ROWS = TableSpec(
    "skipped_rows", {"feed": "string", "fault": "string", "rows": "bigint"}
)


class LoadStopped(Exception):
    """Raised to deliberately interrupt a load in order to test recovery."""


def init_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the missing gold tables and return metadata for every stored column.

    The warehouse starts with only the facility tables. It is initialised twice to simulate a
    deployment that initialises on every startup.
    """
    warehouse = Warehouse(spark, target).start_from(
        Landed(spark, data_dir), FACILITY_DIM, FACILITY_FACT
    )
    warehouse.initialise().initialise()

    def describe_table(spec: TableSpec) -> DataFrame:
        table_df = spark.read.parquet(*warehouse.gold(spec).locations())
        column_metadata = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(data_type).alias("data_type"),
            )
            for position, (name, data_type) in enumerate(
                table_df.select(*spec.columns).dtypes, start=1
            )
        ]
        return table_df.agg(count("*").alias("table_rows")).select(
            lit(spec.name).alias("table_name"),
            inline(array(*column_metadata)),
            "table_rows",
        )

    return union_by_name(concurrently(spark, describe_table, GOLD_TABLES))


@scratch_scope()
def load_gold_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and publish one dimension and three fact tables from the feeds, and return all rows.

    Invalid rows are skipped and counted in the `skipped_rows` report. If a facility appears in
    both the facility and generator feeds, the generator feed takes precedence.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(landing_zone, *GOLD_TABLES)
    silver_dfs = {
        dataset: conform_to_silver(landing_zone.read(dataset.feed))
        for dataset in DATASETS
    }

    # One pass over the feeds yields both the facility names and the skipped row counts.
    counts_df = materialize(
        union_by_name(
            _count_by_fault_and_plant(df, dataset) for dataset, df in silver_dfs.items()
        ),
        "tally",
    )

    def build_facility_dim(dataset: DatasetSpec) -> DataFrame:
        is_valid_feed_row = (col("feed") == dataset.feed.name) & col("fault").isNull()
        return build_dimension(counts_df.filter(is_valid_feed_row))

    replace_facts(
        warehouse,
        {
            dataset.fact: build_fact(filter_loadable_rows(df, dataset), dataset)
            for dataset, df in silver_dfs.items()
        },
        upsert(
            build_facility_dim(FACILITY),
            build_facility_dim(GENERATOR),
            FACILITY_DIM.key,
        ),
    )
    skipped_df = (
        counts_df.dropna(subset="fault")
        .groupBy("feed", "fault")
        .agg(F.sum("rows").alias("rows"))
    )
    warehouse.report(SKIPPED_ROWS).overwrite(skipped_df)

    gold_df = union_by_name(
        warehouse.read(spec).withColumn("table_name", lit(spec.name))
        for spec in GOLD_TABLES
    )
    return gold_df.select("table_name", *GENERATOR_FACT.key, "plant_name", "outage")


def _count_by_fault_and_plant(silver_df: DataFrame, dataset: DatasetSpec) -> DataFrame:
    return (
        silver_df.groupBy(
            record_fault(dataset).alias("fault"), "facility", "facility_name"
        )
        .agg(count("*").alias("rows"), F.max("seq").alias("seq"))
        .withColumn("feed", lit(dataset.feed.name))
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt a generator load between publishing the dimension and the fact, then resume it.

    Returns the per-facility state visible to readers in the 'stopped' and 'restarted' phases.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(
        landing_zone, FACILITY_DIM, GENERATOR_FACT
    )
    valid_df = filter_loadable_rows(
        conform_to_silver(landing_zone.read(GENERATOR.feed)), GENERATOR
    )

    def interrupt_load() -> None:
        raise LoadStopped

    with suppress(LoadStopped):
        fact_dfs = {GENERATOR_FACT: build_fact(valid_df, GENERATOR)}
        replace_facts(
            warehouse,
            fact_dfs,
            build_dimension(valid_df),
            after_dimension=interrupt_load,
        )
    stopped_view_df = materialize(_reader_view(warehouse, "stopped"), "stopped-view")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    resume_load(reopened_warehouse)
    return stopped_view_df.unionByName(_reader_view(reopened_warehouse, "restarted"))


def _reader_view(warehouse: Warehouse, phase: str) -> DataFrame:
    facts_by_facility = warehouse.read(GENERATOR_FACT).groupBy("facility_id")
    facility_stats_df = facts_by_facility.agg(
        count("*").alias("fact_rows"),
        F.max("period").alias("last_period"),
        F.sum(finite_or_null(col("outage"))).alias("outage_sum"),
    )
    view_df = (
        warehouse.read(FACILITY_DIM)
        .join(facility_stats_df, "facility_id", "left")
        .fillna({"fact_rows": 0})
    )
    return view_df.select(lit(phase).alias("phase"), "*")


@scratch_scope()
def replace_fact_guarded(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Try to replace each fact with its full feed, then with only the rows that pass constraints.

    Returns, for each attempt, whether it was published and a summary of the resulting table.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(landing_zone, *GOLD_TABLES)

    def run_publish_attempts(dataset: DatasetSpec) -> DataFrame:
        spec = dataset.fact
        records_df = to_gold_columns(
            conform_to_silver(landing_zone.read(dataset.feed))
        ).select(*spec.columns, "seq")
        # If duplicate keys are an error, only drop copies with the same seq so the audit sees the rest.
        dedup_key = [*spec.key, "seq"] if dataset.refuses_repeats else spec.key
        full_df = materialize(
            latest_per_key(records_df, dedup_key, ["seq"]).drop("seq"), "candidate"
        )
        candidate_dfs = [
            full_df,
            filter_valid_rows(full_df, spec, warehouse.read(FACILITY_DIM)),
        ]
        return union_by_name(
            _attempt_publish(warehouse, spec, df, attempt)
            for attempt, df in enumerate(candidate_dfs, start=1)
        )

    return union_by_name(concurrently(spark, run_publish_attempts, DATASETS))


def _attempt_publish(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, attempt: int
) -> DataFrame:
    try:
        audit = replace_facts(warehouse, {spec: df})[spec]
        published = audit.rows > 0
    except ConstraintError as error:
        audit, published = error.audits[spec], False
    return warehouse.read(spec).agg(
        lit(spec.name).alias("table_name"),
        lit(attempt).alias("attempt"),
        lit(published).alias("published"),
        lit(audit.rows).cast("bigint").alias("offered_rows"),
        lit(audit.violating_rows).cast("bigint").alias("violating_rows"),
        count("*").alias("table_rows"),
        F.sum(finite_or_null(col("outage"))).alias("outage_sum"),
    )
