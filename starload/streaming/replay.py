"""Running a streaming job over a stored table, delivery by delivery."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from starload.datasets import API_PAGES, TableSpec
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.files import Files, NewFolder
from starload.storage.warehouse import Warehouse

DELIVERIES = 3

BATCH_BYTES_SETTING = "spark.starload.stream.batchBytes"

_BATCH_BYTES_PER_CORE = 128 << 20


def read_inbox(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """A stream of the Parquet files that appear anywhere below `folder`.

    A backlog is worked off in batches of `spark.starload.stream.batchBytes`, by default 128 MB for
    each core.
    """
    default = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(default)),
        # By default Spark skips a file that was written a week before the newest one it has seen.
        maxFileAge="36500d",
    )
    return reader.schema(spec.ddl).parquet(folder)


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from `checkpoint`, work off what has arrived since, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    landed: Landed,
    tables: Sequence[TableSpec],
    job: Callable[..., DataStreamWriter],
    warehouse: Warehouse,
    deliveries: int = DELIVERIES,
) -> None:
    """Feed landed `tables` to `job`, which is called with one stream for each and the warehouse.

    A table's timestamp tells when its rows came in. By it, they are cut into `deliveries` of
    similar size. The job is stopped after each and resumed from its checkpoint. Deliveries and
    checkpoint lie in the warehouse, so a later call goes on where this one stopped, and delivers
    nothing twice from the same folder.
    """
    spark = landed.spark
    folder = f"{warehouse.root}/_replays/{job.__name__}"
    files = Files(spark, folder)
    source = Files(spark, landed.folder).absolute(landed.folder)
    origin = hashlib.sha256(source.encode()).hexdigest()[:16]
    pending = f"{folder}/pending/{origin}"

    def prepare(spec: TableSpec) -> None:
        files.make_folder(f"{folder}/inbox/{spec.name}")
        if not files.exists(f"{pending}/{spec.name}"):
            (arrival,) = [
                name for name, kind in spec.columns.items() if kind == "timestamp_ntz"
            ]
            rows = landed.pages() if spec is API_PAGES else landed.read(spec)
            cut = NewFolder(spark, pending, "unfinished")
            _write_deliveries(_with_delivery(rows, arrival, deliveries), cut.path)
            files.move(cut.path, f"{pending}/{spec.name}")

    concurrently(spark, prepare, tables)
    streams = [
        read_inbox(spark, f"{folder}/inbox/{spec.name}", spec) for spec in tables
    ]
    writer = job(*streams, warehouse)
    for delivery in range(deliveries):
        for spec in tables:
            waiting = f"{pending}/{spec.name}/delivery={delivery}"
            if files.exists(waiting):
                files.move(waiting, f"{folder}/inbox/{spec.name}/{origin}-{delivery}")
        catch_up(writer, f"{folder}/checkpoint")


def _with_delivery(rows: DataFrame, arrival: str, deliveries: int) -> DataFrame:
    shares = [(number + 1) / deliveries for number in range(deliveries)]
    (ends,) = rows.agg(
        percentile_approx(arrival, shares, 100).cast("array<string>")
    ).first()
    passed = [
        col(arrival) > lit(end).cast("timestamp_ntz") for end in (ends or [])[:-1]
    ]
    return rows.withColumn("delivery", sum((end.cast("int") for end in passed), lit(0)))


def _write_deliveries(rows: DataFrame, folder: str) -> None:
    # One partitioned write would sort each file split in memory.
    def write(number: int) -> None:
        own = rows.filter(col("delivery") == number).drop("delivery")
        own.write.parquet(f"{folder}/delivery={number}")

    (numbers,) = rows.agg(collect_set("delivery")).first()
    concurrently(rows.sparkSession, write, numbers)
