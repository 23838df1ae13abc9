"""Read and write API responses as JSON Lines files, one response per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.datasets import API_PAGES

_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_page_files(pages: DataFrame, folder: str) -> None:
    """Write API responses to a folder that must not exist yet. Bodies are stored as raw text."""
    pages.select(*API_PAGES.columns).write.options(**_OPTIONS).json(folder)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(API_PAGES.ddl).options(**_OPTIONS).json(folder)
