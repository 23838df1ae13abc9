"""The command line: set up a warehouse, refresh and query it, follow a stream or run any job."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starload import catalog
from starload.datasets import (
    API_PAGES,
    DATASET_NAMES,
    DEFAULT_DATASET,
    FACILITY_FACT,
    DatasetSpec,
    get_dataset,
)
from starload.operators.paging import PagingRules
from starload.plans.extract.fetching import ACCESS_KEY_VARIABLE, fetch_runs
from starload.plans.load.refresh import LOADED, refresh_dataset
from starload.plans.serve.single import (
    DEFAULT_LIMIT,
    DataRequest,
    plants_by_name,
    query_dataset,
)
from starload.session import build_session
from starload.sources.page_files import read_page_files
from starload.sources.service import (
    DEFAULT_CONNECTIONS,
    DEFAULT_FREQUENCY,
    DEFAULT_PAGE_LENGTH,
    HttpService,
)
from starload.storage.database import database_at
from starload.storage.publishing import resume_load
from starload.storage.warehouse import Warehouse
from starload.streaming.replay import catch_up

_PREVIEW_ROWS = 20

# The environment variable behind each property of a database login.
_CREDENTIAL_ENV_VARS = {
    "user": "STARLOAD_JDBC_USER",
    "password": "STARLOAD_JDBC_PASSWORD",
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, AnalysisException) as problem:
        print(f"starload: {problem}", file=sys.stderr)
        return 2


def _init(options: argparse.Namespace) -> None:
    """Create the gold tables that are absent, and finish an interrupted load."""
    warehouse = _open(options)
    for name in resume_load(warehouse):
        print(f"published the interrupted load of {name}")
    warehouse.initialise()


def _refresh(options: argparse.Namespace) -> int:
    """Load a dataset from the live service or from page files. Exits with 1 if nothing loads."""
    dataset = get_dataset(options.dataset)
    warehouse = _open(options)
    rules = PagingRules(
        options.max_rows, options.keep_partial, options.offset, checks_empty_pages=True
    )
    if options.pages:
        pages = read_page_files(warehouse.spark, options.pages)
    else:
        pages = _fetch_pages(options, warehouse, dataset, rules)
    key = (
        FACILITY_FACT.key if options.one_unit_per_plant and dataset.has_plants else None
    )
    warehouse.initialise()
    report = refresh_dataset(warehouse, dataset, pages, rules, options.sample_rate, key)
    outcomes = report.groupBy("outcome", "reason")
    _print_rows(
        outcomes.agg(count("*").alias("runs"), F.sum("records_kept").alias("records"))
    )
    return 1 if report.filter(col("outcome") == LOADED).isEmpty() else 0


def _fetch_pages(
    options: argparse.Namespace,
    warehouse: Warehouse,
    dataset: DatasetSpec,
    rules: PagingRules,
) -> DataFrame:
    key = os.environ.get(ACCESS_KEY_VARIABLE, "")
    service = HttpService(
        options.url,
        key,
        options.frequency,
        connections=options.connections,
        page_length=options.page_length,
    )
    run = warehouse.spark.range(1).select(
        lit(time.time_ns() // 1_000_000).alias("run_id"),
        lit(dataset.name).alias("dataset"),
    )
    answers, _ = fetch_runs(service, run, rules, options.sample_rate)
    warehouse.table("bronze", API_PAGES).append(answers)
    return answers


def _query(options: argparse.Namespace) -> None:
    """Print one page of a dataset, newest first."""
    request = DataRequest(
        options.dataset,
        options.limit,
        options.offset,
        options.period,
        options.facility_id,
    )
    _print_rows(
        query_dataset(_open_existing_warehouse(options), request).sort("row_no")
    )


def _facilities(options: argparse.Namespace) -> None:
    """Print all plants by name."""
    _print_rows(plants_by_name(_open_existing_warehouse(options)).sort("row_no"))


def _follow(options: argparse.Namespace) -> None:
    """Work off the Parquet files that have arrived under <inbox>/<table name> since last time."""
    warehouse = _open(options)
    writer = catalog.build_stream_writer(options.stream, options.inbox, warehouse)
    checkpoint = f"{warehouse.root}/_checkpoints/{options.stream}"
    if options.every:
        writer = writer.trigger(processingTime=f"{options.every} seconds")
        writer.start(checkpointLocation=checkpoint).awaitTermination()
    else:
        catch_up(writer, checkpoint)
    if finish := catalog.POST_STREAM_HOOKS.get(options.stream):
        finish(warehouse)


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in catalog.jobs().items():
        print(f"{name:32}{catalog.summary(job)}")


def _run(options: argparse.Namespace) -> None:
    """Run a job on a folder of landed tables."""
    job = catalog.jobs().get(options.job)
    if job is None:
        raise ValueError(f"unknown job {options.job!r}; `starload jobs` lists them")
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    offered = {
        "target": options.target,
        "dataset": options.dataset and get_dataset(options.dataset),
        "database": options.database and database_at(options.database, login),
    }
    more = {name: value for name, value in offered.items() if value}
    for name in more:
        if not catalog.takes(job, name):
            raise ValueError(f"{options.job} takes no --{name}")
    result = job(build_session(), options.data_dir, **more)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _open(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = _open(options)
    if not warehouse.exists():
        raise ValueError(
            f"there is no warehouse at {warehouse.root}; `starload init` makes one"
        )
    return warehouse


def _print_rows(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *positional: str) -> Callable:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        for argument in positional:
            added.add_argument(argument)
        return added.add_argument

    command(_init, "warehouse")

    option = command(_refresh, "warehouse")
    option("--dataset", choices=DATASET_NAMES, default=DEFAULT_DATASET.name)
    option(
        "--url", help=f"the live service; its key is read from {ACCESS_KEY_VARIABLE}"
    )
    option("--pages", help="a folder of landed page files to load instead")
    option("--frequency", default=DEFAULT_FREQUENCY)
    option(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="requests at a time",
    )
    option("--offset", type=int, default=0, help="records to skip")
    option("--page-length", type=int, default=DEFAULT_PAGE_LENGTH)
    option("--max-rows", type=int, help="request no page from this offset on")
    option("--keep-partial", action="store_true", help="load a run that is cut short")
    option(
        "--sample-rate",
        type=float,
        default=1.0,
        help="share of records to check for keys",
    )
    option(
        "--one-unit-per-plant",
        action="store_true",
        help="keep one reading per plant and day",
    )

    option = command(_query, "warehouse")
    option("--dataset", default=DEFAULT_DATASET.name)
    option("--limit", type=int, default=DEFAULT_LIMIT)
    option("--offset", type=int, default=0)
    option("--period", help="a day, as yyyy-MM-dd")
    option("--facility-id")

    command(_facilities, "warehouse")

    option = command(_follow)
    option("stream", choices=catalog.STREAMING_JOBS)
    option("inbox")
    option("warehouse")
    option(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )

    command(_jobs)

    option = command(_run, "job", "data_dir")
    option("--target", help="where a job that writes tables keeps them")
    option("--dataset", choices=DATASET_NAMES, help="what a database job loads")
    option("--database", metavar="JDBC_URL", help="where a database job loads it")
    option("--output", help="a new folder for the result, as Parquet; else a preview")
    return parser
