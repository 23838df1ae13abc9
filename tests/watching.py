"""Helpers for capturing job metrics: input row counts, write plans and rows written per task."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class WriteMetrics:
    path: str
    plan: str
    file_rows: list[int]


class WriteTracker(list):
    """Record metrics for all subsequent Parquet writes, including scratch tables."""

    def __init__(self, monkeypatch):
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, path, *args):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            original_parquet(writer, path, *args)
            files = Path(urlparse(path).path).rglob("*.parquet")
            self.append(
                WriteMetrics(
                    path, plan, [pq.read_metadata(file).num_rows for file in files]
                )
            )

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)

    def last(self, path_fragment: str) -> WriteMetrics:
        return [write for write in self if path_fragment in write.path][-1]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its scans. The plan must not contain a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


def count_stream_input_rows(writer: DataStreamWriter, checkpoint: str) -> int:
    """Process all available data and count the stream's input rows, including repeated reads."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)
