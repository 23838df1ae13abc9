"""Schema drift and pagination checks on raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    map_keys,
    posexplode_outer,
    reverse,
    size,
    when,
)

from starload.datasets import API_PAGES, RECORD_KEYS
from starload.functions.json_text import is_json_object, json_type, parse_strict_json
from starload.operators.paging import get_latest_responses
from starload.sources.landed import Landed
from starload.sources.pages import OK, parse_pages, record_skeletons
from starload.storage.scratch import materialize

_READING_KEY = ("period", "facility", "generator")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's fields and JSON types, with counts, dates seen and schema membership.

    Records are grouped by JSON structure first, to avoid parsing the fields of every record.
    """
    body, shape = col("body"), col("shape")
    is_readable = (col("status") == OK) & is_json_object(body)
    shape_counts = (
        Landed(spark, data_dir)
        .pages()
        .withColumn("shape", explode(when(is_readable, record_skeletons(body))))
        .filter(shape.startswith("{"))
        .groupBy(
            "dataset", "run_id", col("fetched_at").cast("date").alias("day"), shape
        )
        .count()
    )
    field_name = col("field_name")
    keys = map_keys("fields")
    is_last_occurrence = col("place") == size(keys) - array_position(
        reverse(keys), field_name
    )
    return (
        shape_counts.withColumn(
            "fields", parse_strict_json(shape, "map<string, string>")
        )
        .select("*", posexplode_outer("fields").alias("place", "field_name", "value"))
        .filter(is_last_occurrence)
        .groupBy("dataset", field_name, json_type(col("value")).alias("json_type"))
        .agg(
            F.sum("count").alias("records"),
            count_distinct("run_id").alias("runs"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .withColumn("in_schema", field_name.isin(*RECORD_KEYS.values()))
    )


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for keys duplicated across pages, missing readings and inconsistent totals."""
    landing_zone = Landed(spark, data_dir)
    latest_responses = get_latest_responses(
        landing_zone.read(API_PAGES).select("run_id", "page_offset", "response_id")
    )
    pages = parse_pages(
        landing_zone.pages().join(latest_responses, "response_id", "left_semi")
    ).filter("readable")
    keys = arrays_zip(*[col("records")[name].alias(name) for name in _READING_KEY])
    pages = pages.select(
        "run_id", "page_offset", "page_records", "total", keys.alias("keys")
    )
    pages = materialize(pages, "page-keys")

    totals = pages.groupBy("run_id").agg(
        count("*").alias("pages"),
        F.sum("page_records").alias("records"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    key_counts = (
        pages.select("run_id", "page_offset", inline("keys"))
        .groupBy("run_id", *_READING_KEY)
        .agg((F.min("page_offset") < F.max("page_offset")).alias("overlaps"))
        .groupBy("run_id")
        .agg(
            count("*").alias("distinct_keys"),
            count_if("overlaps").alias("overlap_keys"),
        )
    )
    expected = col("max_total")
    received = col("distinct_keys")
    shortfall = when(expected > received, expected - received).when(
        expected.isNotNull(), 0
    )
    runs = totals.join(key_counts, "run_id", "left").fillna(
        0, ["distinct_keys", "overlap_keys"]
    )
    return runs.select(
        "run_id",
        "pages",
        "records",
        "distinct_keys",
        "overlap_keys",
        "min_total",
        "max_total",
        shortfall.alias("shortfall"),
    )
