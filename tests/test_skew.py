"""Hot keys are distributed across tasks, and large-table code paths return the same results."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from starload.catalog import jobs
from starload.operators.joins import salted_join
from starload.plain_sql import has_statement, load_statement
from tests.building import NOON, answer, delivery, page_body, record
from tests.comparing import assert_same_rows, run_sql

JOBS = jobs()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key, and row counts for its even keys."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 199)
    df = spark.range(4000, numPartitions=16).select(key.alias("key"))
    return df, df.groupBy("key").count().where("key % 2 = 0")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, large_tables, how):
    df, counts_df = skewed
    assert_same_rows(
        salted_join(df, counts_df, ["key"], how), df.join(counts_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(skewed, large_tables):
    joined_pdf = (
        salted_join(*skewed, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert joined_pdf.query("key == 0").task.value_counts(normalize=True).max() < 0.5


def test_salted_join_splits_hot_key_from_single_partition(spark, large_tables):
    df = (
        spark.range(8000, numPartitions=2)
        .where("id < 4000")
        .withColumn("key", col("id") * 0)
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"])
    partition_ids = (
        joined_df.select("id", spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() <= 0.5


@pytest.mark.parametrize(
    "name",
    [
        "audit_data_requests",
        "check_foreign_keys",
        "classify_outage_causes",
        "load_with_quarantine",
        "outage_revisions",
        "outage_state_outlook",
        "outage_unit_audit",
        "request_staleness",
        "stream_feed_match",
    ],
)
def test_skew_handling_does_not_change_results(spark, request, awkward_dir, name):
    if has_statement(name):
        expected = run_sql(load_statement(name), awkward_dir)
    else:
        expected = JOBS[name](spark, awkward_dir).toArrow()
    request.getfixturevalue("large_tables")
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "build_fact_one_unit_per_plant",
        "extract_bronze_records",
        "fetch_and_load_runs",
        "overlapping_unit_outages",
        "plant_identity_groups",
        "refresh_run_outcomes",
        "stream_run_completion",
    ],
)
def test_skew_on_run_day_or_name_does_not_change_results(
    spark, land, large_tables, name
):
    data_dir = land(
        refresh_runs=[(1, None, NOON, True)],
        api_pages=[
            answer(page_body([record(i), record()], 150), 2 * i) for i in range(90)
        ],
        generator_feed=[
            delivery(i, generator=str(i), outage=str(i)) for i in range(90)
        ],
        dim_facilities=[(str(i), "Plant") for i in range(90)],
        fact_generator_outages=[
            (NOON.date(), "p", str(i), float(i)) for i in range(90)
        ],
    )
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(load_statement(name), data_dir)
    )
