"""Helpers for building small test inputs."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starload.datasets import (
    API_PAGES,
    DATA_REQUESTS,
    DATASETS,
    FACILITY,
    GOLD_TABLES,
    REFRESH_RUNS,
    TableSpec,
)

LANDED_TABLES = (
    REFRESH_RUNS,
    API_PAGES,
    DATA_REQUESTS,
    *[dataset.feed for dataset in DATASETS],
    *GOLD_TABLES,
)

NOON = datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_response_ids = itertools.count(1)


def arrow_table(spec: TableSpec, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.ddl)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    assert set(tables) <= {spec.name for spec in LANDED_TABLES}
    for spec in LANDED_TABLES:
        table = arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, spec: TableSpec) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{spec.name}.parquet")


def read_known_readings(data_dir: str, spec: TableSpec) -> pd.DataFrame:
    """Read the fact rows with a finite outage, sorted by series key and period."""
    fact = read_table(data_dir, spec).astype({"period": "datetime64[ms]"})
    return fact[np.isfinite(fact.outage)].sort_values(
        [*spec.key[1:], "period"], ignore_index=True
    )


def record(number: int = 0, **changes) -> dict:
    """Build a valid JSON record for the plant identified by `number`."""
    fields = {
        "period": "2025-03-01",
        "facility": f"p{number}",
        "facilityName": f"Plant {number}",
        "generator": "1",
        "outage": str(number),
        "outage-units": "megawatts",
    }
    return {**fields, **changes}


def page_body(records: Sequence, total: object = None) -> str:
    return json.dumps({"response": {"total": total, "data": list(records)}})


def answer(
    body: str | None, offset: int = 0, status: int | None = 200, **changes
) -> dict:
    """Build an `api_pages` row with an auto-incrementing response ID."""
    row = {
        "response_id": next(_response_ids),
        "run_id": 1,
        "dataset": FACILITY.name,
        "page_offset": offset,
        "page_length": 2,
        "fetched_at": NOON,
        "status": status,
        "body": body,
    }
    return {**row, **changes}


def delivery(seq: int, **changes) -> dict:
    """Build a row that is valid for any feed table."""
    row = {
        "seq": seq,
        "period": "2025-03-01",
        "facility": "p",
        "facility_name": "Plant",
        "generator": "1",
        "outage": "0",
        "outage_units": "megawatts",
        "received_at": NOON,
    }
    return {**row, **changes}


def make_series(
    ids: Sequence[str], start: date, outages: Iterable[float | None]
) -> list[tuple]:
    """Build fact rows for one plant or unit on consecutive days."""
    return [
        (start + timedelta(day), *ids, outage) for day, outage in enumerate(outages)
    ]
