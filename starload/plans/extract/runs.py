"""Extract each run's retained records from its API pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from starload.datasets import RECORD_KEYS, DatasetSpec, TableSpec
from starload.functions.values import first_matching_label
from starload.operators.paging import (
    COMPLETE_REASONS,
    DEFAULT_PAGING_RULES,
    FAILURE_REASONS,
    PAGE_METADATA_COLUMNS,
    PagingRules,
    apply_stop_rules,
    select_retained_pages,
    summarise_runs,
)
from starload.operators.validation import validate_pages, page_rejection
from starload.session import is_small
from starload.sources.landed import Landed
from starload.sources.pages import (
    OK,
    failure_message,
    parse_page_metadata,
    parse_pages,
    unnest_records,
)
from starload.storage.scratch import materialize
from starload.storage.warehouse import Warehouse

DEFAULT_MAX_ROWS = 5000

_EVALUATED_COLUMNS = (
    *PAGE_METADATA_COLUMNS,
    "dataset",
    "rejection",
    "fault",
    "message",
)

FAILED_RUNS = TableSpec(
    "troubled_runs",
    {
        "run_id": "bigint",
        "dataset": "string",
        "stop_reason": "string",
        "stop_offset": "bigint",
        "discarded": "boolean",
        "records_kept": "bigint",
        "status": "int",
        "message": "string",
    },
)


@dataclass(frozen=True)
class Extract:
    """Pages parsed once (`parsed`) and evaluated against the pagination `rules` (`judged`)."""

    parsed: DataFrame
    judged: DataFrame
    rules: PagingRules

    def of(self, dataset: DatasetSpec) -> Extract:
        return self._where(col("dataset") == dataset.name)

    def of_run(self, run_id: int | None) -> Extract:
        """Filter to the pages of one run. The result is empty if `run_id` is None."""
        return self._where(col("run_id") == lit(run_id))

    def _where(self, condition: Column) -> Extract:
        return Extract(
            self.parsed.filter(condition), self.judged.filter(condition), self.rules
        )

    def runs(self) -> DataFrame:
        """Summarise each run's outcome and any `fault` that blocks a retained record from gold.

        A run stopped by a failed page includes that page's `status` and `message`.
        """
        page_fault = when(col("fault").isNotNull(), struct("records_before", "fault"))
        extra_aggs = [
            F.min("dataset").alias("dataset"),
            F.min(page_fault).alias("fault"),
            _first_stop(),
        ]
        is_retained = col("fault.records_before") < col("records_kept")
        is_failed = col("stop_reason").isin(*FAILURE_REASONS)
        error_columns = {
            name: when(is_failed, col("stop")[name]) for name in ("status", "message")
        }
        runs = summarise_runs(self.judged, self.rules, *extra_aggs)
        fault = when(is_retained, col("fault.fault"))
        return runs.withColumns({"fault": fault, **error_columns}).drop("stop")

    def records(self, runs: DataFrame | None = None) -> DataFrame:
        """Return retained records for `runs` (default: all). `seq` is the position in the run."""
        retained_pages = select_retained_pages(
            self.judged, self.runs() if runs is None else runs
        )
        page_key = ["run_id", "response_id"]
        # Records are much larger in memory than on disk, so they must not be broadcast.
        join_hint = "broadcast" if is_small(self.judged) else "merge"
        pages = self.parsed.join(
            retained_pages.select(*page_key, "records_before").hint(join_hint), page_key
        )
        return (
            unnest_records(pages, "run_id", "page_offset", "dataset", "records_before")
            .withColumn("seq", col("records_before") + col("record_no"))
            .drop("records_before")
        )


def _first_stop() -> Column:
    """Build an aggregate that selects a run's first evaluated page with a stop reason."""
    page = struct(
        "page_offset", "dataset", "reason", "status", "message", "records_before"
    )
    return F.min(when(col("reason").isNotNull(), page)).alias("stop")


def extract(
    pages: DataFrame,
    rules: PagingRules = DEFAULT_PAGING_RULES,
    sample_rate: float = 1.0,
) -> Extract:
    """Parse and validate raw responses, then apply the pagination rules to their runs.

    A run is rejected if a validated record lacks a required key or a page total is not an integer.
    With a `sample_rate` below 1, only that fraction of each page's records is validated.
    """
    parsed = validate_pages(pages, sample_rate).select(*_EVALUATED_COLUMNS, "records")
    parsed = materialize(parsed, "parsed-pages")
    return extract_checked(parsed, parsed, rules)


def extract_checked(
    responses: DataFrame,
    stored_responses: DataFrame,
    rules: PagingRules = DEFAULT_PAGING_RULES,
) -> Extract:
    """Build an `Extract` from `validate_pages` output that is a subset of `stored_responses`."""
    evaluated = materialize(
        apply_stop_rules(responses.select(*_EVALUATED_COLUMNS), rules), "judged-pages"
    )
    return Extract(
        stored_responses.select(*_EVALUATED_COLUMNS, "records"), evaluated, rules
    )


def report_failed_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    failed_runs = runs.filter(~col("stop_reason").isin(*COMPLETE_REASONS))
    warehouse.report(FAILED_RUNS).overwrite(failed_runs)


def extract_bronze_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the raw records from all runs that the pagination and validation rules accept.

    Discarded or truncated runs are written to the `troubled_runs` report with their stop reason.
    """
    extracted = extract(Landed(spark, data_dir).pages())
    report_failed_runs(Warehouse(spark, target), extracted.runs())
    return extracted.records().select(
        "run_id", "page_offset", "record_no", "dataset", *RECORD_KEYS
    )


def refresh_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failing page, failure reason and service message for each failed run."""
    error_columns = [page_rejection(), failure_message().alias("message")]
    pages = parse_pages(Landed(spark, data_dir).pages()).select(
        *PAGE_METADATA_COLUMNS, "dataset", *error_columns
    )
    stop_pages = (
        apply_stop_rules(materialize(pages, "page-outlines"))
        .groupBy("run_id")
        .agg(_first_stop())
    )
    reason, status = col("reason"), col("status")
    error_type = first_matching_label(
        {"timeout": status.isNull(), "http_error": status != OK, "corrupt": lit(True)}
    )
    failures = stop_pages.select("run_id", "stop.*").filter(
        reason.isin(*FAILURE_REASONS)
    )
    classified = failures.withColumn(
        "reason", when(reason == "error", error_type).otherwise(reason)
    )
    return classified.select(
        "run_id", "dataset", "page_offset", reason, status, "message", "records_before"
    )


def page_cutoff_capped(
    spark: SparkSession, data_dir: str, max_rows: int | None = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Return each run's stop offset, reason and retained record count under the `max_rows` cap."""
    rules = PagingRules(max_rows=max_rows)
    page_metadata = parse_page_metadata(Landed(spark, data_dir).pages()).select(
        *PAGE_METADATA_COLUMNS
    )
    evaluated = apply_stop_rules(materialize(page_metadata, "page-outlines"), rules)
    return summarise_runs(evaluated, rules).drop("pages", "discarded")
