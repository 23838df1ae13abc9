"""Pagination stop rules, which determine where a run ends and whether its pages are kept.

The rules are defined as if a run's pages were fetched sequentially by ascending offset, and give
the same result for pages fetched in parallel. The first page that meets a condition stops the run:

    auth          403 with a JSON body                     the run is discarded
    error         any other unreadable page                earlier pages are kept
    (rejection)   a caller-supplied reason                 the run is discarded
    empty         no records                               earlier pages are kept
    bad_total     a non-integer total                      the run is discarded
    total         cumulative records reach the total       this page is the last one kept
    short         fewer records than requested             this page is the last one kept
    cap           the next offset would reach `max_rows`   this page is the last one kept

A run without such a page is 'unfinished' and keeps all its pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
    try_add,
    when,
    zeroifnull,
)

from starload.functions.values import first_matching_label
from starload.operators.joins import salted_join
from starload.operators.merging import latest_per_key
from starload.operators.ordering import (
    block_from_id,
    max_before,
    sum_before,
    with_running_aggregates,
)
from starload.sources.pages import is_auth_failure
from starload.storage.scratch import materialize

UNFINISHED = "unfinished"
COMPLETE_REASONS = ("empty", "total", "short")
TRUNCATED_REASONS = ("error", "cap", UNFINISHED)
FAILURE_REASONS = ("auth", "error", "missing_keys", "bad_total")

# Response columns required by `apply_stop_rules`.
PAGE_METADATA_COLUMNS = (
    "response_id",
    "run_id",
    "page_offset",
    "page_length",
    "status",
    "is_json",
    "readable",
    "page_records",
    "total",
    "bad_total",
)


@dataclass(frozen=True)
class PagingRules:
    """Configuration for the stop rules.

    `max_rows` is a safety limit applied at page boundaries. If `keep_partial` is false, truncated
    runs are discarded. Records skipped by `start_offset` count towards the run's total. If
    `checks_empty_pages` is true, a non-integer total discards the run even on an empty page.
    """

    max_rows: int | None = None
    keep_partial: bool = True
    start_offset: int = 0
    checks_empty_pages: bool = False


DEFAULT_PAGING_RULES = PagingRules()


def get_latest_responses(pages: DataFrame) -> DataFrame:
    """Return the latest response per run and offset, so retries supersede earlier attempts."""
    return latest_per_key(pages, ["run_id", "page_offset"], ["response_id"])


def apply_stop_rules(
    page_metadata: DataFrame, rules: PagingRules = DEFAULT_PAGING_RULES
) -> DataFrame:
    """Apply the stop rules to page metadata, which may include a `rejection` column.

    Returns the latest response to each request, with the per-run running counts `pages_before` and
    `records_before`, and the `reason`, if any, that the run would stop on reaching that page.
    """
    pages = with_running_aggregates(
        get_latest_responses(page_metadata).withColumn(
            "block", block_from_id(col("page_offset"))
        ),
        within=["run_id"],
        order=["page_offset"],
        pages_before=sum_before(lit(1)),
        records_before=sum_before(col("page_records")),
    )
    rejection = col("rejection") if "rejection" in page_metadata.columns else lit(None)
    return pages.withColumn("reason", _stop_reason(rules, rejection)).drop("block")


def summarise_runs(
    evaluated_pages: DataFrame, rules: PagingRules, *extra_aggs: Column
) -> DataFrame:
    """Summarise `apply_stop_rules` output per run: stop reason, retained counts, `extra_aggs`."""
    record_count = col("page_records")
    progress = struct(
        "page_offset",
        "reason",
        (col("pages_before") + 1).alias("pages"),
        (col("pages_before") + (record_count > 0).cast("int")).alias("filled_pages"),
        (col("records_before") + record_count).alias("records"),
    )
    first_stop = F.min(when(col("reason").isNotNull(), progress))
    runs = evaluated_pages.groupBy("run_id").agg(
        coalesce(first_stop, F.max(progress)).alias("end"),
        count("*").alias("pages"),
        *extra_aggs,
    )
    end = col("end")
    stop_reason = coalesce(end["reason"], lit(UNFINISHED))
    is_retained = stop_reason.isin(
        *COMPLETE_REASONS, *(TRUNCATED_REASONS if rules.keep_partial else ())
    )
    summary_columns = {
        "stop_reason": stop_reason,
        "stop_offset": when(end["reason"].isNotNull(), end["page_offset"]),
        "discarded": ~is_retained,
        "pages_kept": when(is_retained, end["filled_pages"]).otherwise(0),
        "records_kept": when(is_retained, end["records"]).otherwise(0),
        "pages_ignored": col("pages") - end["pages"],
    }
    return runs.withColumns(summary_columns).drop("end")


def select_retained_pages(evaluated_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter `apply_stop_rules` output to the pages containing the given runs' `records_kept`."""
    pages = salted_join(
        evaluated_pages, runs.select("run_id", "records_kept"), ["run_id"]
    )
    return pages.filter(col("records_before") < col("records_kept"))


def filter_reachable_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the requests in `page_metadata` that a client paginating sequentially would reach.

    The client starts at offset 0 and advances by each page's length, until a page stops the run or
    the next one is missing.
    """
    offset = col("page_offset")
    mismatch_offset = col("astray")
    expected_offset = col("due")
    page_end = struct(
        offset, try_add(offset, greatest("page_length", lit(1))).alias("end")
    )
    pages = get_latest_responses(page_metadata)
    has_overlaps = True
    # Each pass finds the first page per run with an unexpected offset. Pages after a gap are
    # unreachable, but a page that overlaps the previous one is just skipped, requiring another pass.
    while has_overlaps:
        blocks = pages.withColumn("block", block_from_id(offset))
        chained = with_running_aggregates(
            blocks, ["run_id"], ["page_offset"], previous=max_before(page_end)
        )
        chained = materialize(
            chained.withColumn("due", zeroifnull("previous.end")), "page-chain"
        )
        mismatches = chained.filter(offset != expected_offset).groupBy("run_id")
        mismatches = mismatches.agg(
            F.min(offset).alias("astray"), min_by(expected_offset, offset).alias("due")
        )
        has_overlaps = not mismatches.filter(
            mismatch_offset < expected_offset
        ).isEmpty()
        is_reachable = (
            mismatch_offset.isNull()
            | (offset < mismatch_offset)
            | ((mismatch_offset < expected_offset) & (offset >= expected_offset))
        )
        joined = salted_join(
            chained.select(*pages.columns), mismatches, ["run_id"], "left"
        )
        pages = joined.filter(is_reachable).select(*pages.columns)

    evaluated_pages = materialize(
        apply_stop_rules(pages).select("run_id", offset, "reason"), "judged-pages"
    )
    stop_offsets = (
        evaluated_pages.dropna(subset="reason")
        .groupBy("run_id")
        .agg(F.min(offset).alias("stop"))
    )
    pages_with_stop = salted_join(evaluated_pages, stop_offsets, ["run_id"], "left")
    return pages_with_stop.filter(offset <= coalesce("stop", offset)).select(
        "run_id", offset
    )


def _stop_reason(rules: PagingRules, rejection: Column) -> Column:
    record_count = col("page_records")
    failure_conditions = {
        "auth": is_auth_failure(),
        "error": ~col("readable"),
        "bad_total": lit(rules.checks_empty_pages)
        & (record_count == 0)
        & col("bad_total"),
    }
    end_conditions = {
        "empty": record_count == 0,
        "bad_total": col("bad_total"),
        "total": rules.start_offset + col("records_before") + record_count
        >= zeroifnull("total"),
        "short": record_count < col("page_length"),
    }
    if rules.max_rows is not None:
        last_offset = rules.max_rows - col("page_length").cast("bigint")
        end_conditions["cap"] = col("page_offset") >= last_offset
    return coalesce(
        first_matching_label(failure_conditions),
        rejection,
        first_matching_label(end_conditions),
    )
