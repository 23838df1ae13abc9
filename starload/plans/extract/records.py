"""Jobs that process records page by page, without pagination rules or record shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    col,
    count,
    greatest,
    inline,
    lit,
    posexplode_outer,
    product,
    sequence,
    struct,
    transform,
)

from starload.datasets import API_PAGES, TableSpec
from starload.functions.json_text import is_json_object
from starload.operators.joins import salted_join
from starload.operators.sampling import sample_positions, sample_size
from starload.operators.validation import count_incomplete, incomplete_records
from starload.sources.landed import Landed
from starload.sources.page_files import land_page_files, read_page_files
from starload.sources.pages import OK, parse_pages
from starload.storage.scratch import materialize, scratch_folder
from starload.storage.table import Table
from starload.storage.warehouse import Warehouse

VALIDATION_SAMPLE_RATE = 0.1
COMPARED_RATES = (0.01, VALIDATION_SAMPLE_RATE, 0.2, 0.5)

CORRUPT_PAGES = TableSpec("corrupt_pages", API_PAGES.columns)


def unnest_page_files(
    spark: SparkSession, pages_dir: str, quarantine: Table
) -> DataFrame:
    """Explode the successful responses in a directory of page files into one row per record.

    A response whose body is not a JSON object is written to `quarantine` unchanged and appears in
    the output as a single `corrupt` row.
    """
    pages = read_page_files(spark, pages_dir).filter(col("status") == OK)
    quarantine.overwrite(pages.filter(~is_json_object(col("body"))))
    records = parse_pages(pages).select(
        "response_id",
        posexplode_outer("records").alias("record_no", "record"),
        (~col("readable")).alias("corrupt"),
    )
    records = records.filter(col("corrupt") | col("record_no").isNotNull())
    return records.select("response_id", "record_no", "corrupt", "record.*")


def unnest_landed_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write responses as JSON files and read them back as records, quarantining corrupt pages."""
    pages_dir = f"{scratch_folder(spark, 'page-files')}/pages"
    land_page_files(Landed(spark, data_dir).pages(), pages_dir)
    quarantine = Warehouse(spark, target).table("quarantine", CORRUPT_PAGES)
    return unnest_page_files(spark, pages_dir, quarantine)


def required_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing required keys for every incomplete raw record."""
    pages = parse_pages(Landed(spark, data_dir).pages())
    violations = pages.select("response_id", "run_id", inline(incomplete_records()))
    return violations.select("response_id", "record_no", "run_id", "missing_keys")


def page_sample(
    spark: SparkSession, data_dir: str, rate: float = VALIDATION_SAMPLE_RATE
) -> DataFrame:
    """Deterministically sample records for validation at `rate`, with at least one per page."""
    positions = sample_positions(col("response_id"), col("page_records"), rate)
    sampled_records = transform(
        positions,
        lambda index: struct(
            index.alias("record_no"), col("records")[index].alias("record")
        ),
    )
    return (
        parse_pages(Landed(spark, data_dir).pages())
        .select("response_id", "page_records", inline(sampled_records))
        .select(
            "response_id", "record_no", "page_records", "record.period", "record.outage"
        )
    )


def validate_sample(
    pages: DataFrame, rate: float = VALIDATION_SAMPLE_RATE
) -> DataFrame:
    """Validate a sample of each readable page's records. A run passes if all those pages pass."""
    record_count = col("page_records")
    validated = (
        parse_pages(pages)
        .filter("readable")
        .withColumn("failed", count_incomplete(rate))
        .select(
            "response_id",
            "run_id",
            record_count.alias("records"),
            sample_size(record_count, rate).alias("sampled"),
            "failed",
            (col("failed") == 0).alias("page_passed"),
        )
    )
    validated = materialize(validated, "checked-pages")
    run_results = validated.groupBy("run_id").agg(
        bool_and("page_passed").alias("run_passed")
    )
    return salted_join(validated, run_results, ["run_id"]).select(
        *validated.columns, "run_passed"
    )


def sampled_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail every page and run by checking a 10% sample of records for required keys."""
    return validate_sample(Landed(spark, data_dir).pages())


def spot_check_escape_risk(
    spark: SparkSession, data_dir: str, rates: Sequence[float] = COMPARED_RATES
) -> DataFrame:
    """Compute the probability that a run with incomplete records passes at each sample rate.

    This quantifies what a smaller sample would miss. No sample is drawn: the result is the exact
    probability that every incomplete record falls outside its page's sample.
    """
    page_size = col("page_records")
    invalid_count = col("bad")
    unsampled_count = col("unseen")
    pages = parse_pages(Landed(spark, data_dir).pages())
    pages = materialize(
        pages.select("run_id", page_size, count_incomplete().alias("bad")), "checked"
    )
    rate_scenarios = [
        struct(
            lit(float(rate)).alias("rate"),
            (page_size - sample_size(page_size, rate)).alias("unseen"),
        )
        for rate in rates
    ]
    page_pass_probability = aggregate(
        sequence(lit(0), invalid_count - 1),
        lit(1.0),
        lambda acc, i: acc * greatest(unsampled_count - i, lit(0)) / (page_size - i),
    )
    return (
        pages.filter(invalid_count > 0)
        .select("*", inline(array(*rate_scenarios)))
        .groupBy("run_id", "rate")
        .agg(
            count("*").alias("bad_pages"),
            F.sum(invalid_count).alias("bad_records"),
            product(page_pass_probability).alias("escape_chance"),
        )
    )
