"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from starload.llm.batches import slice_batches
from starload.storage.files import NewFolder
from starload.storage.scratch import shared_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_to_bytes(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def row_key() -> Column:
    """Build a join key that identifies a document even if its `doc_id` is null or not unique."""
    return struct(col("doc_id"), xxhash64(text_to_bytes()).alias("text_hash")).alias(
        "row_key"
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` in `keys_df`.

    Among rows with the same `doc_id` and text, keep the one whose other columns sort first as JSON.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    deduped_df = (
        wrap_with_row_key(docs)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def map_arrow_column(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to `input_col` in Arrow batches.

    Returns `passthrough_cols` followed by the output columns declared in `output_ddl`.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, -1):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *func(values)], names=column_names
            )

    projected_df = df.select(*passthrough_cols, input_col.alias("_value"))
    schema = StructType([*projected_df.schema[:-1], *StructType.fromDDL(output_ddl)])
    column_names = schema.names
    return projected_df.mapInArrow(map_batches, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to the shared folder, and clean up on exit.

    Checkpoints survive executor loss, so their upstream shuffle files are no longer needed. Within
    the context, Spark is configured to delete shuffle files after each action.
    """
    folder = NewFolder(spark, shared_folder(spark), "starload-work")

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{NewFolder(spark, folder.path, 'step').path}/rows"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        folder.remove()
