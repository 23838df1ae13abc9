"""Streaming jobs over API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from starload.datasets import API_PAGES, BY_RUN, RECORD_KEYS, SILVER, TableSpec
from starload.functions.values import first_matching_label
from starload.operators.joins import salted_join
from starload.operators.merging import upsert
from starload.operators.modelling import conform_to_silver
from starload.operators.paging import get_latest_responses
from starload.operators.validation import count_incomplete
from starload.sources.landed import Landed
from starload.sources.pages import OK, parse_page_metadata, parse_pages, unnest_records
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.warehouse import Warehouse
from starload.streaming.batches import append_once, overwrite_once
from starload.streaming.replay import replay

PAGE_RECORDS = TableSpec(
    "page_records",
    {
        "response_id": "bigint",
        "record_no": "int",
        "dataset": "string",
        **{field: SILVER.columns[field] for field in RECORD_KEYS},
    },
)

REJECTED_PAGES = TableSpec("refused_pages", {**API_PAGES.columns, "reason": "string"})

PAGE_LOG = TableSpec(
    "page_log",
    {
        "run_id": "bigint",
        "page_offset": "bigint",
        "response_id": "bigint",
        "page_length": "int",
        "readable": "boolean",
        "page_records": "bigint",
        "total": "bigint",
    },
    key=("run_id", "response_id"),
    split=BY_RUN,
)

RUN_STATUS = TableSpec(
    "run_status",
    {
        "run_id": "bigint",
        "pages": "bigint",
        "failed_pages": "bigint",
        "records": "bigint",
        "total": "bigint",
        "is_complete": "boolean",
        "resume_offset": "bigint",
    },
    key=("run_id",),
    split=BY_RUN,
)

# The inclusive HTTP status range for each error counter in the health table.
_STATUS_RANGES = {
    "server_errors": (500, 599),
    "auth_errors": (403, 403),
    "throttled": (429, 429),
}

FETCH_HEALTH = TableSpec(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        "dataset": "string",
        **dict.fromkeys(["responses", "timeouts", *_STATUS_RANGES], "bigint"),
        "failure_share": "double",
    },
    key=("window_start", "dataset"),
)


def ingest_pages(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append typed records from valid responses to silver, and quarantine invalid responses."""
    silver = warehouse.table("silver", PAGE_RECORDS)
    quarantine = warehouse.table("quarantine", REJECTED_PAGES)
    reason = first_matching_label(
        {
            "timeout": col("status").isNull(),
            "http_error": col("status") != OK,
            "not_json": ~col("is_json"),
            "missing_keys": count_incomplete() > 0,
        }
    )
    is_rejected = col("reason").isNotNull()
    validated = parse_pages(pages).withColumn("reason", reason)
    validated = validated.withColumn("body", when(is_rejected, col("body")))

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "page-batch")
        records = conform_to_silver(
            unnest_records(batch_df.filter(~is_rejected), "response_id", "dataset")
        )
        append_once(
            {silver: records, quarantine: batch_df.filter(is_rejected)}, batch_id
        )

    return validated.writeStream.foreachBatch(process_batch)


def track_runs(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each run's status: whether it is complete and, if not, the offset to resume from.

    Response bodies are parsed once into a narrow log table, from which a batch recomputes the
    affected runs. Only those runs' buckets are read and rewritten.
    """
    log = warehouse.table("bronze", PAGE_LOG)
    status = warehouse.report(RUN_STATUS)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "page-batch")
        append_once({log: batch_df}, batch_id)
        run_ids = batch_df.select("run_id").distinct()
        buckets = status.parts_in(batch_df)
        # Run IDs increase over time, so this lower bound lets the scan skip older log files.
        recent_pages = log.read(buckets).filter(
            col("run_id") >= batch_df.agg(F.min("run_id")).scalar()
        )
        affected_pages = get_latest_responses(
            salted_join(recent_pages, run_ids, ["run_id"], "left_semi")
        )
        unchanged_runs = status.read(buckets).join(run_ids, "run_id", "left_anti")
        overwrite_once(
            status,
            unchanged_runs.unionByName(_run_status(affected_pages)),
            batch_id,
            buckets,
        )

    return (
        parse_page_metadata(pages)
        .select(*PAGE_LOG.columns)
        .writeStream.foreachBatch(process_batch)
    )


def _run_status(pages: DataFrame) -> DataFrame:
    offset = col("page_offset")
    is_failed = ~col("readable")
    is_complete = coalesce(F.sum("page_records") >= F.max("total"), lit(False))
    next_offset = F.max(offset) + max_by("page_length", offset)
    resume_offset = coalesce(F.min(when(is_failed, offset)), next_offset)
    return pages.groupBy("run_id").agg(
        count("*").alias("pages"),
        count_if(is_failed).alias("failed_pages"),
        F.sum("page_records").alias("records"),
        F.max("total").alias("total"),
        is_complete.alias("is_complete"),
        when(~is_complete, resume_offset).alias("resume_offset"),
    )


def watch_fetches(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count API failures per dataset in one-hour windows that slide every 15 minutes."""
    table = warehouse.report(FETCH_HEALTH)
    status = col("status")
    windows = pages.groupBy(
        window("fetched_at", "1 hour", "15 minutes"), "dataset"
    ).agg(
        count("*").alias("responses"),
        count_if(status.isNull()).alias("timeouts"),
        *[
            count_if(status.between(*bounds)).alias(name)
            for name, bounds in _STATUS_RANGES.items()
        ],
        (count_if(~status.eqNullSafe(OK)) / count("*")).alias("failure_share"),
    )
    windows = windows.withColumn("window_start", col("window.start")).drop("window")

    @scratch_scope()
    def process_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates, "windows")
        overwrite_once(table, upsert(table.read(), updates, FETCH_HEALTH.key), batch_id)

    return windows.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the landed responses, quarantine invalid pages and return the rest as typed records."""
    warehouse = Warehouse(spark, target)
    replay(Landed(spark, data_dir), [API_PAGES], ingest_pages, warehouse)
    return warehouse.table("silver", PAGE_RECORDS).read()


def stream_run_completion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the landed responses and return each run's completion status and resume offset."""
    warehouse = Warehouse(spark, target)
    replay(Landed(spark, data_dir), [API_PAGES], track_runs, warehouse)
    return warehouse.report(RUN_STATUS).read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the landed responses and count timeouts, errors and throttling per sliding hour."""
    warehouse = Warehouse(spark, target)
    tables = [API_PAGES.without("body")]
    replay(Landed(spark, data_dir), tables, watch_fetches, warehouse)
    return warehouse.report(FETCH_HEALTH).read()
