"""Similarity search and clustering on plant and unit outage profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    hypot,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from starload.datasets import FACILITY_FACT, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import array_literal
from starload.operators.clustering import k_means
from starload.operators.neighbours import nearest_neighbours
from starload.operators.series import filter_positive_outages
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

# Round shares so that floating-point summation order cannot make equal profiles differ.
_SHARE_DECIMALS = 12


def approx_similar_plants(
    spark: SparkSession, data_dir: str, peers: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Find each plant's nearest neighbours by cosine similarity of monthly outage totals.

    Similarity scores are exact. Neighbour selection is accurate to within `tolerance`.
    """
    outages = filter_positive_outages(Landed(spark, data_dir).read(FACILITY_FACT))
    outages = outages.withColumn("month", year("period") * 12 + F.month("period"))
    months = sorted(
        row["month"] for row in outages.select("month").distinct().collect()
    )
    profiles = (
        outages.groupBy(col("facility_id").alias("id"), "month")
        .agg(F.sum("outage").alias("total"))
        .groupBy("id")
        .agg(
            map_from_entries(collect_list(struct("month", "total"))).alias("totals"),
            aggregate(sort_array(collect_list("total")), lit(0.0), hypot).alias(
                "length"
            ),
        )
    )
    normalised_vector = transform(
        array_literal(months, "int"),
        lambda month: zeroifnull(col("totals")[month]) / col("length"),
    )
    neighbours = nearest_neighbours(
        profiles.withColumn("vector", normalised_vector), peers, tolerance
    )
    return neighbours.select(
        col("id").alias("facility_id"),
        col("peer").alias("peer_id"),
        "rank_no",
        "similarity",
    )


def cluster_outage_seasons(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster units with k-means on their share of total outage in each month of the year."""
    outage = col("outage")
    monthly_shares = [
        F.round(
            F.sum(when(col("month") == month, outage).otherwise(0)) / F.sum(outage),
            _SHARE_DECIMALS,
        )
        for month in range(1, 13)
    ]
    profiles = (
        filter_positive_outages(Landed(spark, data_dir).read(GENERATOR_FACT))
        .withColumn("month", F.month("period"))
        .groupBy(*GENERATOR_KEY)
        .agg(array(*monthly_shares).alias("vector"))
    )
    return k_means(materialize(profiles, "profiles"), clusters).drop("vector")
