"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "_value",
    "place",
    "node",
    "bytes",
    "digest",
    "spans",
    "kept",
    "count",
    "ids",
    "score",
    "shard",
    "string",
    "with.dot",
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def random_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "tön",
        "ve",
        "dra",
        "pe",
        "ni",
        "os",
        "ul",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
