"""Idempotent micro-batch helpers that give the streaming jobs exactly-once results.

After a failure, Spark retries the unfinished batch. A table therefore commits the batch ID
atomically with its rows, and skips any batch it has already committed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starload.operators.dealing import GroupSizes, aggregate_small_groups
from starload.operators.merging import union_by_name
from starload.session import concurrently
from starload.storage.table import StagedWrite, Table


def stage_once(table: Table, df: DataFrame, batch_id: int) -> StagedWrite | None:
    """Stage `df` for `append_once` to publish. Return None if the batch is already committed."""
    return table.stage_append(df) if _is_new_batch(table, batch_id) else None


def append_once(
    appends: Mapping[Table, DataFrame | StagedWrite], batch_id: int
) -> bool:
    """Stage the appends concurrently, then publish them in the given order.

    Return False if every table had already committed the batch.
    """

    def stage(table: Table) -> StagedWrite:
        data = appends[table]
        return data if isinstance(data, StagedWrite) else table.stage_append(data)

    tables = [table for table in appends if _is_new_batch(table, batch_id)]
    if tables:
        staged_writes = concurrently(tables[0].spark, stage, tables)
        for table, staged in zip(tables, staged_writes):
            _publish_batch(table, staged, batch_id)
    return bool(tables)


def overwrite_once(
    table: Table,
    df: DataFrame,
    batch_id: int,
    partitions: Collection[str] | None = None,
) -> None:
    if _is_new_batch(table, batch_id):
        _publish_batch(table, table.stage(df, partitions), batch_id)


def mark_new(
    batch_df: DataFrame,
    seen_df: DataFrame,
    join_key: Sequence[str] = (),
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Deduplicate the union of both inputs, setting `is_new` on rows found only in `batch_df`.

    Comparison is null-safe. The result is range-partitioned by the batch's leading columns or, if
    `join_key` is given, partitioned for a join on it. For `sizes`, see `aggregate_small_groups`.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*batch_df.columns).agg((count("_seen") == 0).alias("is_new"))

    combined = union_by_name([batch_df, seen_df.withColumn("_seen", lit(True))])
    key = join_key or batch_df.columns
    return aggregate_small_groups(
        combined, key, deduplicate, in_ranges=not join_key, sizes=sizes
    )


def _is_new_batch(table: Table, batch_id: int) -> bool:
    version = table.version()
    # A new checkpoint restarts batch IDs at 0, so its batches would be skipped as retries and lost.
    if version.stream_id not in (None, _stream_id(table)):
        raise ValueError(
            f"{table.path} is fed from another checkpoint; resume that one instead"
        )
    return batch_id > version.batch_id


def _publish_batch(table: Table, staged: StagedWrite, batch_id: int) -> None:
    version = replace(staged.version, stream_id=_stream_id(table), batch_id=batch_id)
    table.publish(replace(staged, version=version))


def _stream_id(table: Table) -> str | None:
    """Return the running query's ID, which is stable across restarts from the same checkpoint."""
    return table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
