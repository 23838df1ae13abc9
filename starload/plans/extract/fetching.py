"""Fetch API pages in parallel, both across and within runs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starload.datasets import API_PAGES, DATASET_NAMES, DEFAULT_DATASET, REFRESH_RUNS
from starload.functions.values import first_matching_label
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.paging import (
    DEFAULT_PAGING_RULES,
    PAGE_METADATA_COLUMNS,
    UNFINISHED,
    PagingRules,
    apply_stop_rules,
    get_latest_responses,
    summarise_runs,
)
from starload.operators.validation import page_rejection
from starload.plans.extract.runs import Extract, extract_checked, report_failed_runs
from starload.sources.landed import Landed
from starload.sources.pages import (
    auth_message,
    is_auth_failure,
    parse_page_metadata,
    parse_pages,
)
from starload.sources.service import (
    REQUEST_COLUMNS,
    REQUEST_KEY,
    HttpService,
    RecordedService,
    Service,
    fetch_validated_responses,
)
from starload.storage.scratch import materialize
from starload.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Stop reason for a run whose next page has no recorded response.
UNANSWERED = "unanswered"

SERVICE_URL_SETTING = "spark.starload.service.url"
ACCESS_KEY_VARIABLE = "STARLOAD_ACCESS_KEY"

# Initial limit on pages per run in a batch, doubled for each later batch, so that an implausible
# total cannot overload the service. Batches continue until every run has stopped.
_FIRST_LOOK_AHEAD = 1024


def triggered_runs(landing_zone: Landed) -> DataFrame:
    """Return each triggered run with its dataset and, in `barred`, any reason it cannot fetch."""
    dataset = coalesce("dataset", lit(DEFAULT_DATASET.name))
    skip_reason = first_matching_label(
        {"unknown_dataset": ~dataset.isin(*DATASET_NAMES), "no_key": ~col("has_key")}
    )
    runs = landing_zone.read(REFRESH_RUNS)
    return runs.select(
        "run_id", dataset.alias("dataset"), "requested_at", skip_reason.alias("barred")
    )


def fetch_runs(
    service: HttpService,
    runs: DataFrame,
    rules: PagingRules = DEFAULT_PAGING_RULES,
    sample_rate: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Fetch a few large runs (`run_id`, `dataset`) in batches of parallel page requests.

    The total reported by a run's first page determines which pages to request next. A run gets no
    further batches once a page stops it or fails validation. Each batch is materialized before
    use, so executor loss does not refetch earlier batches. Returns all responses and their
    `summarise_runs` output, with each run's `retries`.
    """
    requests = service.first_requests(runs, rules.start_offset)
    batches: list[DataFrame] = []
    while True:
        look_ahead = _FIRST_LOOK_AHEAD << min(len(batches), 10)
        validated = parse_pages(service.fetch(requests)).select(
            "*", page_rejection(sample_rate)
        )
        batches.append(materialize(validated.drop("records"), "answers"))
        logger.info("stored wave %d of answers", len(batches))
        responses = union_by_name(batches)
        progress = materialize(_summarise_progress(responses, rules), "run-progress")
        unfinished_runs = progress.filter(col("stop_reason") == UNFINISHED)
        if unfinished_runs.isEmpty():
            return responses.select(*API_PAGES.columns), progress.drop("last_page")
        requests = _next_requests(
            unfinished_runs.select("run_id", "last_page.*"), rules, look_ahead
        )


def _summarise_progress(responses: DataFrame, rules: PagingRules) -> DataFrame:
    evaluated = apply_stop_rules(
        responses.select(*PAGE_METADATA_COLUMNS, "dataset", "attempt", "rejection"),
        rules,
    )
    received = rules.start_offset + col("records_before") + col("page_records")
    page = struct(
        "page_offset", "page_length", "dataset", "total", received.alias("received")
    )
    retries = count_if(col("attempt") > 1)
    return summarise_runs(
        evaluated, rules, retries.alias("retries"), F.max(page).alias("last_page")
    )


def _next_requests(
    last_pages: DataFrame, rules: PagingRules, look_ahead: int
) -> DataFrame:
    """Build each unfinished run's next page requests from the total reported by its last page."""
    offset = col("page_offset")
    length = col("page_length")

    def count_pages(record_count: Column) -> Column:
        return ceil(record_count / length)

    page_count = least(count_pages(col("total") - col("received")), lit(look_ahead))
    if rules.max_rows is not None:
        page_count = least(page_count, count_pages(rules.max_rows - offset) - 1)
    offsets = sequence(offset + length, offset + page_count * length, length)
    return last_pages.select(
        "run_id", "dataset", explode(offsets).alias("page_offset"), length
    )


def configured_service(landing_zone: Landed) -> Service:
    """Return the live service if `spark.starload.service.url` is set, else the recorded service.

    The live service's access key comes from the environment variable `STARLOAD_ACCESS_KEY`.
    """
    url = landing_zone.spark.conf.get(SERVICE_URL_SETTING, None)
    if url:
        return HttpService(url, os.environ.get(ACCESS_KEY_VARIABLE, ""))
    return RecordedService(landing_zone.read(API_PAGES))


def fetch_and_land(
    service: Service, runs: DataFrame, warehouse: Warehouse
) -> tuple[Extract, DataFrame]:
    """Fetch pages for eligible `triggered_runs` and append new responses to `bronze/api_pages`.

    Returns the extract of the fetched responses and every run with its outcome. Failed or truncated
    runs are written to the `troubled_runs` report with the service's status and message.
    """
    is_eligible = col("barred").isNull()
    responses, stored_responses = fetch_validated_responses(
        service, runs.filter(is_eligible)
    )
    bronze = warehouse.table("bronze", API_PAGES)
    bronze.append(
        responses.join(bronze.read(), ["response_id", *REQUEST_KEY], "left_anti")
    )

    extracted = extract_checked(responses, stored_responses)
    reason = col("stop_reason")
    retries = responses.groupBy("run_id").agg(
        count_if(col("attempt") > 1).alias("retries")
    )
    final_reason = coalesce(
        "barred", when(reason != UNFINISHED, reason), lit(UNANSWERED)
    )
    run_summaries = (
        runs.join(extracted.runs().drop("dataset"), "run_id", "left")
        .join(retries, "run_id", "left")
        .withColumn("stop_reason", final_reason)
        .fillna({"pages": 0, "retries": 0, "records_kept": 0, "discarded": False})
    )
    run_summaries = materialize(run_summaries, "fetched-runs")
    report_failed_runs(warehouse, run_summaries.filter(is_eligible))
    return extracted, run_summaries


def extract_live_api(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch every triggered run from the service and append the responses to `bronze/api_pages`.

    Returns one row per run with the reason it stopped or was skipped, the number of pages received
    and retried, the number of records retained, and whether the service was `live` or replayed
    from a recording.
    """
    landing_zone = Landed(spark, data_dir)
    service = service or configured_service(landing_zone)
    _, runs = fetch_and_land(
        service, triggered_runs(landing_zone), Warehouse(spark, target)
    )
    is_live = lit(service.is_live).alias("live")
    return runs.select(
        "run_id", "dataset", "stop_reason", "pages", "retries", "records_kept", is_live
    )


def paged_source_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every recorded page for runs with an access key, retrying transient failures once.

    Returns one row per request describing its latest response, whether or not it succeeded.
    """
    landing_zone = Landed(spark, data_dir)
    recorded_pages = landing_zone.read(API_PAGES)
    runs_with_key = landing_zone.read(REFRESH_RUNS).filter("has_key").select("run_id")
    requests = (
        salted_join(
            recorded_pages.select(*REQUEST_COLUMNS),
            runs_with_key,
            ["run_id"],
            "left_semi",
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min("dataset").alias("dataset"), F.min("page_length").alias("page_length")
        )
    )
    responses = parse_page_metadata(
        get_latest_responses(RecordedService(recorded_pages).fetch(requests))
    )
    is_readable = col("readable")
    return responses.select(
        *REQUEST_KEY,
        col("attempt").alias("attempts"),
        "status",
        when(is_readable, col("page_records")).alias("records"),
        when(is_readable & ~col("bad_total"), zeroifnull("total")).alias("total"),
        when(is_auth_failure(), auth_message(col("body"))).alias("error_message"),
    )
