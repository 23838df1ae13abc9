"""Deterministic, exact-size sampling that is independent of row order and partitioning.

Each record's id is hashed with a seed, and the records with the lowest hashes are selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starload.operators.joins import salted_join
from starload.storage.scratch import materialize

DEFAULT_SEED = 1


def sample_size(count: Column, rate: float) -> Column:
    """Return `count * rate` rounded down, with a minimum of 1 when `count` is positive."""
    if not 0 < rate <= 1:
        raise ValueError(f"the sample rate must be above 0 and at most 1, not {rate}")
    return least(count, greatest(floor(count * rate), lit(1))).cast("bigint")


def sample_positions(
    page_id: Column, count: Column, rate: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return an array of `sample_size(count, rate)` distinct indices below `count`."""
    hashed_positions = transform(
        array_repeat(lit(seed), count.cast("int")),
        lambda salt, index: struct(
            xxhash64(salt, page_id, index).alias("lot"), index.alias("place")
        ),
    )
    return F.slice(
        sort_array(hashed_positions), 1, sample_size(count, rate).cast("int")
    )["place"]


def stratified_sample(
    rows: DataFrame, stratum: str, record_id: str, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `sample_size(n, rate)` of each stratum's n records, adding n as `records`.

    Rows sharing a `record_id` must be exact duplicates and are counted once. No stratum is fully
    sorted: counts per hash bucket show which buckets are included in full, and only the boundary
    bucket is ranked. The bucket count and size are both about the square root of the row count.
    `rows` is read and shuffled once for deduplication, so it should have few columns.
    """
    rows = materialize(rows.distinct(), "records")
    record_hash = xxhash64(lit(seed), record_id)
    bucket_bits = rows.count().bit_length() // 2 + 1
    bucketed = rows.withColumn("lot_range", shiftright(record_hash, 64 - bucket_bits))

    stratum_window = Window.partitionBy(stratum)
    preceding_count = F.sum("count").over(stratum_window.orderBy("lot_range")) - col(
        "count"
    )
    cutoffs = (
        bucketed.groupBy(stratum, "lot_range")
        .count()
        .withColumn("records", F.sum("count").over(stratum_window))
        .withColumn("still_needed", sample_size(col("records"), rate) - preceding_count)
        .filter(col("still_needed").between(1, col("count")))
        .select(
            stratum, col("lot_range").alias("last_range"), "still_needed", "records"
        )
    )
    candidates = salted_join(bucketed, materialize(cutoffs, "cutoffs"), [stratum])
    full_bucket_rows = candidates.filter(col("lot_range") < col("last_range"))
    boundary_rows = (
        candidates.filter(col("lot_range") == col("last_range"))
        .withColumn(
            "place", row_number().over(stratum_window.orderBy(record_hash, record_id))
        )
        .filter(col("place") <= col("still_needed"))
    )
    columns = [*rows.columns, "records"]
    return full_bucket_rows.select(*columns).unionByName(boundary_rows.select(*columns))
