"""Deduplication, upsert and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from starload.operators.dealing import GroupSizes, aggregate_small_groups


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key, preserving its nulls.

    This is an aggregation, so each task shuffles one row per key however many duplicates it has.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    value_aggs = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*value_aggs)


def latest_per_key_bounded(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    in_ranges: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Run `latest_per_key` with bounded task sizes, for data where most keys have one or two rows.

    See `aggregate_small_groups`.
    """
    return aggregate_small_groups(
        df,
        key,
        lambda input_df: latest_per_key(input_df, key, order_by),
        in_ranges,
        sizes,
    )


def upsert(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys from `incoming`, overwrite matching rows (even with nulls), keep the rest."""
    return current.join(incoming, list(key), "left_anti").unionByName(incoming)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
