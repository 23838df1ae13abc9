"""Salted joins of rows to their group aggregates, where one key may hold a third of the rows.

Spark's skew join optimization applies only if both sides come directly from a shuffle. A side that
was just aggregated by the join key does not, so a hot key ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starload.operators.dealing import GroupSizes
from starload.session import is_small

# Target number of rows per salt bucket of a hot key.
PART_ROWS = 50_000

_SAMPLED_ROWS_PER_SALT = 25

# A hot key must also fill this fraction of an average partition, which caps the number of hot keys.
_HOT_KEY_FRACTION = 0.25


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
    may_broadcast: bool = True,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, using an inner join or any left join.

    Unless Spark will broadcast the lookup, rows with hot keys are salted and the matching lookup
    rows are replicated for every salt. Hot keys are detected from a sample of `rows`, or of
    `counted_in`, which should have roughly the same keys and be cheaper to read. Disable
    `may_broadcast` if the lookup takes far more memory than its file size suggests. Sampling is
    skipped if the group `sizes` rule out a hot key.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(right if may_broadcast else right.hint("merge"), on, how)

    key, is_broadcast = list(key), may_broadcast and is_small(lookup)
    sample_source = rows if counted_in is None else counted_in
    hot_keys = None if is_broadcast else _find_hot_keys(sample_source, key, sizes)
    if hot_keys is None:
        return join(rows, lookup, key)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*key))
        return (
            hashed_df.join(broadcast(hot_keys), "_hash", "left")
            .fillna({"_parts": 1})
            .drop("_hash")
        )

    # The row hash spreads a key that arrives in a single partition, and the partition id spreads
    # exact duplicates. Both are stable across task retries.
    salt = pmod(F.hash(*rows.columns).cast("long") + spark_partition_id(), "_parts") + 1
    all_salts = sequence(lit(1), "_parts")
    salted_df = with_salt_count(rows).withColumn("_salt", salt).drop("_parts")
    replicated_lookup = (
        with_salt_count(lookup).withColumn("_salt", explode(all_salts)).drop("_parts")
    )
    return join(salted_df, replicated_lookup, [*key, "_salt"]).drop("_salt")


def _find_hot_keys(
    rows: DataFrame, key: list[str], known_sizes: GroupSizes | None
) -> DataFrame | None:
    """Return each hot key's `_hash` and salt bucket count (`_parts`), or None if no key is hot."""
    if known_sizes and not known_sizes.may_exceed(PART_ROWS):
        return None
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(col("count") / _SAMPLED_ROWS_PER_SALT), lit(num_partitions))
    sample_df = rows.select(*key).sample(
        min(_SAMPLED_ROWS_PER_SALT / PART_ROWS, 1.0), seed=0
    )
    counts_df = (
        sample_df.select(xxhash64(*key).alias("_hash"))
        .rollup("_hash")
        .count()
        .filter(num_salts > 1)
    )
    # Limit to the maximum possible number of hot keys, plus the rollup's grand total in the first row.
    top_keys = counts_df.orderBy(desc("count"), "_hash").limit(
        int(num_partitions / _HOT_KEY_FRACTION) + 1
    )
    top_keys = top_keys.withColumn("_parts", num_salts).toArrow()
    sizes = top_keys["count"].to_numpy()
    hot_keys = (
        top_keys[1:]
        .filter(sizes[1:] >= sizes[:1] * _HOT_KEY_FRACTION / num_partitions)
        .drop_columns("count")
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
