"""End-to-end refreshes: load raw pages into silver, upsert the dimension and replace the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from starload.datasets import (
    API_PAGES,
    DATASETS,
    FACILITY,
    GENERATOR,
    NATIONAL,
    FACILITY_DIM,
    DatasetSpec,
    TableSpec,
)
from starload.functions.values import first_matching_label
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.modelling import (
    build_dimension,
    build_fact,
    conform_to_silver,
    with_facility_names,
)
from starload.operators.ordering import (
    max_before,
    sort_into_blocks,
    with_running_aggregates,
)
from starload.operators.paging import PagingRules
from starload.plans.extract.fetching import (
    configured_service,
    fetch_and_land,
    triggered_runs,
)
from starload.plans.extract.runs import Extract, extract
from starload.plans.load.silver import write_silver
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.sources.service import Service
from starload.storage.publishing import replace_facts
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.warehouse import Warehouse

LOADED = "loaded"
REFUSED = "refused"
EMPTY = "empty"

REFRESH_RULES = PagingRules(checks_empty_pages=True)


def run_report(dataset: DatasetSpec) -> TableSpec:
    """Return the report table spec for the run outcomes of the dataset's latest refresh."""
    return TableSpec(
        f"runs-{dataset.name}",
        {
            "run_id": "bigint",
            "outcome": "string",
            "reason": "string",
            "records_kept": "bigint",
            "status": "int",
            "message": "string",
        },
    )


def run_outcomes(extracted: Extract, datasets: Sequence[DatasetSpec]) -> DataFrame:
    """Return the `outcome`, `reason` and `records_kept` of each extracted run.

    A run is 'rejected' by the paging rules, 'empty', 'refused' because one of its records fails
    gold validation, or 'loaded'. If a page request failed, `status` and `message` hold the API
    response.
    """
    runs_df = extracted.runs()
    validation_error = col("fault")
    unique_key_datasets = [dataset for dataset in datasets if dataset.refuses_repeats]
    if unique_key_datasets:
        runs_with_duplicates_df = union_by_name(
            _runs_with_duplicates(extracted, dataset) for dataset in unique_key_datasets
        )
        runs_df = runs_df.join(
            runs_with_duplicates_df.withColumn("repeats", lit(True)), "run_id", "left"
        )
        validation_error = coalesce(validation_error, when(col("repeats"), "duplicate"))
    record_count = col("records_kept")
    outcome = first_matching_label(
        {
            "rejected": col("discarded"),
            EMPTY: record_count == 0,
            REFUSED: validation_error.isNotNull(),
        }
    )
    return runs_df.select(
        "run_id",
        coalesce(outcome, lit(LOADED)).alias("outcome"),
        coalesce(validation_error, "stop_reason").alias("reason"),
        record_count,
        "status",
        "message",
    )


def _runs_with_duplicates(extracted: Extract, dataset: DatasetSpec) -> DataFrame:
    rows_by_key = (
        extracted.of(dataset).records().groupBy("run_id", "period", *dataset.id_fields)
    )
    return rows_by_key.count().filter(col("count") > 1).select("run_id").distinct()


@scratch_scope()
def refresh_dataset(
    warehouse: Warehouse,
    dataset: DatasetSpec,
    pages: DataFrame,
    rules: PagingRules = REFRESH_RULES,
    sample_rate: float = 1.0,
    fact_key: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh one dataset from the raw API responses of any number of runs; return its run report.

    The valid runs are combined to replace the silver and fact tables, with later runs taking
    precedence. If there is no valid run, only the report changes. The report is published last, so
    it never reflects a failed load. If `fact_key` is a subset of the primary key, readings are
    deduplicated on it.
    """
    extracted = extract(
        pages.filter(col("dataset") == dataset.name), rules, sample_rate
    )
    report_table = warehouse.report(run_report(dataset))
    staged_outcomes = report_table.stage(run_outcomes(extracted, [dataset]))
    try:
        valid_runs_df = report_table.preview(staged_outcomes).filter(
            col("outcome") == LOADED
        )
        if write_silver(warehouse, dataset, extracted.records(valid_runs_df)):
            silver_df = warehouse.silver(dataset).read()
            facilities_df = build_dimension(silver_df) if dataset.has_plants else None
            replace_facts(
                warehouse,
                {dataset.fact: build_fact(silver_df, dataset, fact_key)},
                facilities_df,
            )
    except Exception:
        staged_outcomes.discard()
        raise
    report_table.publish(staged_outcomes)
    return report_table.read()


def read_fact_with_names(warehouse: Warehouse, dataset: DatasetSpec) -> DataFrame:
    """Read the dataset's published fact table, joining facility names where applicable."""
    fact_df = warehouse.read(dataset.fact)
    if not dataset.has_plants:
        return fact_df
    enriched_df = with_facility_names(fact_df, warehouse.read(FACILITY_DIM))
    return enriched_df.select(*dataset.fact.key, "plant_name", "outage")


def _refresh_landed(
    landing_zone: Landed, dataset: DatasetSpec, target: str | None
) -> DataFrame:
    table_specs = (
        (FACILITY_DIM, dataset.fact) if dataset.has_plants else (dataset.fact,)
    )
    warehouse = Warehouse(landing_zone.spark, target).start_from(
        landing_zone, *table_specs
    )
    refresh_dataset(warehouse, dataset, landing_zone.pages())
    return read_fact_with_names(warehouse, dataset)


def refresh_facility_outages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the facility dataset from the landed pages and return the published readings."""
    return _refresh_landed(Landed(spark, data_dir), FACILITY, target)


def refresh_generator_outages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the generator dataset from the landed pages and return the published readings."""
    return _refresh_landed(Landed(spark, data_dir), GENERATOR, target)


def refresh_national_outages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the national dataset from the landed pages and return the published readings."""
    return _refresh_landed(Landed(spark, data_dir), NATIONAL, target)


def refresh_run_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process the triggered refreshes as if they ran sequentially.

    Returns each run's outcome and the ID of the run whose data is live after it finishes. All runs
    are evaluated together, and only the final state is written. A run without pages in `data_dir`
    falls back to those that `extract_live_api` has landed in `target`.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).initialise()
    runs_df = triggered_runs(landing_zone)
    pages = landing_zone.pages()
    if (bronze_table := warehouse.table("bronze", API_PAGES)).exists():
        landed_run_ids_df = pages.select("run_id").distinct()
        pages = pages.unionByName(
            salted_join(bronze_table.read(), landed_run_ids_df, ["run_id"], "left_anti")
        )
    allowed_runs_df = runs_df.filter(col("barred").isNull()).select("run_id", "dataset")
    extracted = extract(
        salted_join(pages.drop("dataset"), allowed_runs_df, ["run_id"]), REFRESH_RULES
    )
    outcomes_df = runs_df.join(
        run_outcomes(extracted, DATASETS), "run_id", "left"
    ).select(
        "run_id",
        "dataset",
        coalesce("barred", "outcome", lit(EMPTY)).alias("outcome"),
        zeroifnull("records_kept").alias("records_kept"),
    )
    history_df = sort_into_blocks(outcomes_df, ["dataset", "run_id"])
    is_loaded = col("outcome") == LOADED
    _write_last_silver(warehouse, extracted, history_df.filter(is_loaded))
    _publish_last_runs(warehouse, extracted, history_df.filter(is_loaded))

    loaded_run_id = when(is_loaded, col("run_id"))
    history_df = with_running_aggregates(
        history_df, ["dataset"], ["run_id"], earlier_id=max_before(loaded_run_id)
    )
    live_run_id = coalesce(loaded_run_id, "earlier_id").alias("live_run_id")
    report_df = history_df.select(*outcomes_df.columns, live_run_id)
    return report_df.withColumnRenamed("records_kept", "records")


def fetch_and_load_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run the triggered refreshes in one job: fetch, land the responses, load silver and gold.

    Each silver table is loaded from its dataset's latest run that retained records, and each fact
    from the latest run that passes gold validation. After the writes complete, returns each run's
    response count (`answers`), whether it was `loaded` and, if so, its `fact_rows` and `outage_sum`.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).initialise()
    service = service or configured_service(landing_zone)
    extracted, fetched_df = fetch_and_land(
        service, triggered_runs(landing_zone), warehouse
    )
    outcomes_df = run_outcomes(extracted, DATASETS).select("run_id", "outcome")
    runs_df = materialize(fetched_df.join(outcomes_df, "run_id", "left"), "runs")
    is_loaded = col("outcome").eqNullSafe(LOADED)
    _write_last_silver(warehouse, extracted, runs_df.filter(col("records_kept") > 0))
    _publish_last_runs(warehouse, extracted, runs_df.filter(is_loaded))

    def build_fact_per_run(dataset: DatasetSpec) -> DataFrame:
        silver_df = conform_to_silver(
            extracted.of(dataset).records(runs_df.filter(is_loaded))
        )
        return build_fact(silver_df, dataset, ["run_id", *dataset.fact.key])

    facts_by_run = union_by_name(map(build_fact_per_run, DATASETS)).groupBy("run_id")
    run_stats_df = facts_by_run.agg(
        count("*").alias("fact_rows"), F.sum("outage").alias("outage_sum")
    )
    response_count = (col("pages") + col("retries")).alias("answers")
    report_df = runs_df.select("run_id", response_count, is_loaded.alias("loaded"))
    return report_df.join(run_stats_df, "run_id", "left").fillna(
        0, ["fact_rows", "outage_sum"]
    )


def _last_run_records(
    extracted: Extract, runs_df: DataFrame, dataset: DatasetSpec
) -> DataFrame:
    # Collect the run ID first so that other runs' records are filtered out before any shuffle.
    runs_df = runs_df.filter(col("dataset") == dataset.name)
    (last_run_id,) = runs_df.agg(F.max("run_id")).first()
    last_run_df = runs_df.filter(col("run_id") == lit(last_run_id)).limit(1)
    return extracted.of(dataset).of_run(last_run_id).records(last_run_df)


def _write_last_silver(
    warehouse: Warehouse, extracted: Extract, runs_df: DataFrame
) -> None:
    def write_dataset(dataset: DatasetSpec) -> None:
        write_silver(warehouse, dataset, _last_run_records(extracted, runs_df, dataset))

    concurrently(warehouse.spark, write_dataset, DATASETS)


def _publish_last_runs(
    warehouse: Warehouse, extracted: Extract, loaded_runs_df: DataFrame
) -> None:
    """Replace each fact with its latest loaded run, and upsert facilities from all loaded runs."""
    fact_dfs = {
        dataset.fact: build_fact(
            conform_to_silver(_last_run_records(extracted, loaded_runs_df, dataset)),
            dataset,
        )
        for dataset in DATASETS
    }
    datasets_with_facilities = [
        dataset.name for dataset in DATASETS if dataset.has_plants
    ]
    facilities_df = build_dimension(
        extracted.records(loaded_runs_df).filter(
            col("dataset").isin(datasets_with_facilities)
        )
    )
    replace_facts(warehouse, fact_dfs, facilities_df)
