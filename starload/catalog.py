"""Look up batch and streaming jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starload import plans, streaming
from starload.datasets import API_PAGES, FACILITY_FEED, GENERATOR_FEED
from starload.storage.warehouse import Warehouse
from starload.streaming.arrivals import (
    drop_repeats,
    follow_sessions,
    match_feeds,
    publish_unmatched,
)
from starload.streaming.pages import ingest_pages, track_runs, watch_fetches
from starload.streaming.readings import raise_alerts, total_fleet, upsert_star
from starload.streaming.replay import read_inbox

Job = Callable[..., DataFrame]

# Streaming job name -> (writer builder, input tables).
STREAMING_JOBS = {
    "ingest_pages": (ingest_pages, [API_PAGES]),
    "track_runs": (track_runs, [API_PAGES]),
    "watch_fetches": (watch_fetches, [API_PAGES]),
    "upsert_star": (upsert_star, [GENERATOR_FEED]),
    "total_fleet": (total_fleet, [GENERATOR_FEED]),
    "raise_alerts": (raise_alerts, [FACILITY_FEED]),
    "drop_repeats": (drop_repeats, [GENERATOR_FEED]),
    "follow_sessions": (follow_sessions, [GENERATOR_FEED]),
    "match_feeds": (match_feeds, [GENERATOR_FEED, FACILITY_FEED]),
}

# Hooks to run after a stream has processed all available input.
POST_STREAM_HOOKS = {"match_feeds": publish_unmatched}


def jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are `(spark, data_dir)`."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return jobs_by_name


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def takes(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def build_stream_writer(
    name: str, inbox: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Build the named stream's writer, reading each input table from `<inbox>/<table name>`."""
    build_writer, input_specs = STREAMING_JOBS[name]
    input_dfs = [
        read_inbox(warehouse.spark, f"{inbox}/{spec.name}", spec)
        for spec in input_specs
    ]
    return build_writer(*input_dfs, warehouse)
