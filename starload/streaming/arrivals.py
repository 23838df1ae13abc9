"""Streaming jobs based on record arrival: feed matching, sessionization and deduplication."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starload.datasets import (
    BY_MONTH,
    BY_FACILITY,
    FACILITY,
    GENERATOR,
    FACILITY_FACT,
    RECORD_KEYS,
    PartitionSpec,
    TableSpec,
)
from starload.operators.dealing import aggregate_small_groups, estimate_group_sizes
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.modelling import conform_to_silver, filter_complete_keys
from starload.sources.landed import Landed
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.table import Table
from starload.storage.warehouse import Warehouse
from starload.streaming.batches import append_once, mark_new, overwrite_once, stage_once
from starload.streaming.replay import replay

MATCH_WINDOW = timedelta(hours=24)
SESSION_GAP = timedelta(hours=48)

SEEN_RECORDS = TableSpec(
    "seen_records",
    {
        "is_unit": "boolean",
        "seq": "bigint",
        "period": "date",
        "facility_id": "string",
        "generator": "string",
        "outage": "double",
        "received_at": "timestamp_ntz",
    },
    key=("is_unit", "seq"),
    split=BY_MONTH,
)

# The same table plus the day of `received_at`, as Spark cannot skip row groups on a timestamp_ntz.
# The column is null for rows written without it.
_SEEN_BY_ARRIVAL = replace(
    SEEN_RECORDS, columns={**SEEN_RECORDS.columns, "arrival_day": "int"}
)

FEED_MATCHES = TableSpec(
    "feed_matches",
    {
        "unit_seq": "bigint",
        "plant_seq": "bigint",
        "period": "date",
        "facility_id": "string",
        "generator": "string",
        "unit_outage": "double",
        "plant_outage": "double",
    },
)

UNMATCHED_UNITS = replace(
    FEED_MATCHES.without("plant_seq", "plant_outage"), name="unmatched_units"
)

# Holds every unit record that was unmatched on arrival, plus a few that did match.
PENDING_UNITS = replace(UNMATCHED_UNITS, name="waiting_units")

SEEN_DELIVERIES = TableSpec(
    "seen_deliveries",
    {"received_at": "timestamp_ntz", "seq": "bigint", "facility_id": "string"},
    key=("received_at", "seq", "facility_id"),
    split=PartitionSpec("arrival_month", "trunc(CAST(received_at AS date), 'month')"),
)

DELIVERY_SESSIONS = TableSpec(
    "delivery_sessions",
    {
        "facility_id": "string",
        "first_received": "timestamp_ntz",
        "last_received": "timestamp_ntz",
        "records": "bigint",
    },
    key=("facility_id", "first_received"),
    split=BY_FACILITY,
)

UNIT_REPORTS = TableSpec(
    "unit_reports",
    dict.fromkeys(["period", "facility", "generator", "outage"], "string"),
    split=PartitionSpec(
        "month", "coalesce(regexp_substr(period, '^[0-9]{4}-(0[1-9]|1[0-2])'), 'none')"
    ),
)

_ARRIVAL_DAY = "unix_date(CAST(received_at AS date))"


def _time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket containing `timestamp`, counted from year 1."""
    elapsed = timestamp - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("bigint") / width.total_seconds())


def _partitions_and_days(seen: Table) -> list[Column]:
    """Return aggregates that collect a batch's partitions of `seen` and its arrival days.

    Both sets are bounded by the number of distinct dates, not by the row count.
    """
    partitions = collect_set(expr(seen.spec.split.expression)).cast("array<string>")
    return [partitions.alias("parts"), collect_set(expr(_ARRIVAL_DAY)).alias("days")]


def _read_arrival_window(
    seen: Table, partitions: list[str], days: list[int], margin_days: int = 0
) -> DataFrame:
    """Read the rows in `partitions` of `seen` that arrived within `margin_days` of any of `days`."""
    window_days = sorted(
        {
            day + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
    )
    in_window = (
        expr(f"{_ARRIVAL_DAY} IN ({', '.join(map(str, window_days))})")
        if window_days
        else lit(False)
    )
    df = seen.read(partitions)
    day = col("arrival_day")
    if window_days and "arrival_day" in df.columns:
        df = df.filter(day.between(window_days[0], window_days[-1]) | day.isNull())
    return df.filter(in_window | col("received_at").isNull()).drop("arrival_day")


def match_feeds(
    unit_feed: DataFrame, plant_feed: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join unit and facility records on facility and period if they arrive within 24 hours.

    A match is appended by the batch containing the later of its two records. Without a watermark,
    a stream-stream join would hold both feeds in state, so earlier records are stored in a table
    instead. A batch reads only its own month partitions, and shuffles only rows that arrived within
    a day of its own records, since no other row can be a duplicate or a match.

    Every action on a batch would read and parse both feeds in full. The batch is therefore written
    to that table first, and each later step reads back only the columns and feed it needs.
    """
    seen = warehouse.table("silver", _SEEN_BY_ARRIVAL).taking_ranges()
    matches = warehouse.report(FEED_MATCHES)
    pending = warehouse.table("silver", PENDING_UNITS)
    margin_days = ceil(MATCH_WINDOW / timedelta(days=1))

    @scratch_scope()
    def process_batch(arrived: DataFrame, batch_id: int) -> None:
        observation = Observation()
        with_arrival_day = arrived.withColumn("arrival_day", expr(_ARRIVAL_DAY))
        staged = stage_once(
            seen,
            with_arrival_day.observe(observation, *_partitions_and_days(seen)),
            batch_id,
        )
        if staged is None:
            return
        if (staged_df := seen.added_rows(staged)) is not None:
            arrived = staged_df.select(*arrived.columns)
            metrics = observation.get
        else:
            # A write that compacts older folders runs in the table's session, so it is not observed.
            metrics = arrived.agg(*_partitions_and_days(seen)).first()
        earlier = _read_arrival_window(
            seen, metrics["parts"], metrics["days"], margin_days
        )
        joined = materialize(_new_meetings(arrived, earlier), "meetings")
        is_pair = col("is_pair")
        # Publish `seen` last, so a retry still treats its records as new if the matches are missing.
        appends = {
            matches: joined.filter(is_pair),
            pending: joined.filter(~is_pair),
            seen: staged,
        }
        append_once(appends, batch_id)

    both_feeds = union_by_name(
        filter_complete_keys(conform_to_silver(feed), FACILITY).withColumn(
            "is_unit", lit(is_unit)
        )
        for feed, is_unit in ((unit_feed, True), (plant_feed, False))
    )
    return both_feeds.select(*SEEN_RECORDS.columns).writeStream.foreachBatch(
        process_batch
    )


def publish_unmatched(warehouse: Warehouse) -> None:
    """Publish the unit records that are still unmatched. Call after `match_feeds` has stopped."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return aggregate_small_groups(
            df, ["unit_seq"], lambda partitioned: partitioned.distinct()
        )

    matched = deduplicate(warehouse.report(FEED_MATCHES).read().select("unit_seq"))
    pending = deduplicate(warehouse.table("silver", PENDING_UNITS).read())
    warehouse.report(UNMATCHED_UNITS).overwrite(
        pending.join(matched, "unit_seq", "left_anti")
    )


def read_matched_and_unmatched(warehouse: Warehouse) -> DataFrame:
    """Return the union of the outputs of `match_feeds` and `publish_unmatched`."""
    return union_by_name(
        warehouse.report(spec).read() for spec in (FEED_MATCHES, UNMATCHED_UNITS)
    )


def _select_join_side(records: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{side}_{name}" for name in ("seq", "outage", "received_at", "is_new")
    }
    return records.filter(col("is_unit") == (side == "unit")).withColumnsRenamed(
        renames
    )


def _with_time_buckets(records: DataFrame) -> DataFrame:
    """Add `slot`, a time bucket two match windows wide.

    A unit record gets one bucket. A facility record is exploded into both buckets it could match.
    """
    window = _time_bucket(col("received_at"), MATCH_WINDOW)
    candidate_windows = when(col("is_unit"), array(window)).otherwise(
        array(window - 1, window + 1)
    )
    exploded = records.withColumn("slot", explode(candidate_windows))
    return exploded.withColumn("slot", floor(col("slot") / 2))


def _new_meetings(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return a batch's new matches (`is_pair`) and its new unit records that may be unmatched."""
    # With the time bucket in the join key, records are compared only if they arrived close
    # together. Deduplication and the join share one sample and one shuffle.
    join_key = [*FACILITY_FACT.key, "slot"]
    arrived = _with_time_buckets(arrived)
    earlier = _with_time_buckets(earlier)
    combined = union_by_name([arrived, earlier])
    sizes = estimate_group_sizes(combined, join_key)
    records = mark_new(arrived, earlier, join_key, sizes)
    units = _select_join_side(records, "unit")
    facilities = _select_join_side(records, "plant").drop("generator", "is_unit")
    combined_units = combined.filter("is_unit")
    arrival_gap = F.abs(col("unit_received_at") - col("plant_received_at"))
    return (
        salted_join(
            units,
            facilities,
            join_key,
            "left",
            combined_units,
            may_broadcast=False,
            sizes=sizes,
        )
        .withColumn("is_pair", (arrival_gap <= MATCH_WINDOW).eqNullSafe(True))
        .filter(col("unit_is_new") | (col("is_pair") & col("plant_is_new")))
        .select(*FEED_MATCHES.columns, "is_pair")
    )


def follow_sessions(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each facility's delivery sessions, which end after a gap of more than 48 hours.

    New records are pre-aggregated into one span per 48-hour bucket, so the sort is bounded by the
    time range rather than a facility's record count. Only the affected facilities' partitions are
    rewritten. Records are deduplicated against a table of seen records, from which a batch reads
    only its own arrival days.
    """
    seen = warehouse.table("silver", SEEN_DELIVERIES).taking_ranges()
    sessions = warehouse.report(DELIVERY_SESSIONS)
    received_at = col("received_at")

    @scratch_scope()
    def process_batch(arrived: DataFrame, batch_id: int) -> None:
        partitions, days = arrived.agg(*_partitions_and_days(seen)).first()
        new_records = mark_new(
            arrived, _read_arrival_window(seen, partitions, days)
        ).filter("is_new")
        new_records = materialize(new_records, "records")
        grouped = new_records.groupBy(
            "facility_id", _time_bucket(received_at, SESSION_GAP)
        )
        spans = grouped.agg(
            F.min(received_at).alias("first_received"),
            F.max(received_at).alias("last_received"),
            count("*").alias("records"),
        )
        spans = materialize(spans.select(*DELIVERY_SESSIONS.columns), "spans")
        buckets = sessions.parts_in(spans)
        merged = _merge_sessions(union_by_name([sessions.read(buckets), spans]))
        # Publish `seen` last, so a retry still treats its records as new if the sessions lack them.
        overwrite_once(sessions, merged, batch_id, buckets)
        append_once({seen: new_records}, batch_id)

    records = feed.select(
        received_at, "seq", col("facility").alias("facility_id")
    ).dropna()
    return records.writeStream.foreachBatch(process_batch)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    facility_window = Window.partitionBy("facility_id").orderBy("first_received")
    previous_end = F.max("last_received").over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence", col("first_received") - previous_end > SESSION_GAP
        )
        .withColumn("session", count_if("after_silence").over(facility_window))
        .groupBy("facility_id", "session")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("records").alias("records"),
        )
    )


def stream_feed_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay both feeds and left-join unit records to facility records received within a day."""
    warehouse = Warehouse(spark, target)
    tables = [
        dataset.feed.without("facility_name", "outage_units")
        for dataset in (GENERATOR, FACILITY)
    ]
    replay(Landed(spark, data_dir), tables, match_feeds, warehouse)
    publish_unmatched(warehouse)
    return read_matched_and_unmatched(warehouse)


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the unit feed and return each facility's sessions, split at gaps over 48 hours."""
    warehouse = Warehouse(spark, target)
    tables = [GENERATOR.feed.without(*RECORD_KEYS.keys() - {"facility"})]
    replay(Landed(spark, data_dir), tables, follow_sessions, warehouse)
    return warehouse.report(DELIVERY_SESSIONS).read()


def drop_repeats(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate the unit feed, appending each distinct report as raw strings when first seen.

    The target table doubles as the deduplication state. A batch reads only its own month partitions.
    """
    reports = warehouse.table("bronze", UNIT_REPORTS).taking_ranges()

    def process_batch(arrived: DataFrame, batch_id: int) -> None:
        flagged = mark_new(arrived, reports.read(reports.parts_in(arrived)))
        append_once({reports: flagged.filter("is_new")}, batch_id)

    return feed.select(*UNIT_REPORTS.columns).writeStream.foreachBatch(process_batch)


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the unit feed and return its distinct reports, however late duplicates arrive."""
    warehouse = Warehouse(spark, target)
    tables = [GENERATOR.feed.without("seq", "facility_name", "outage_units")]
    replay(Landed(spark, data_dir), tables, drop_repeats, warehouse)
    return warehouse.table("bronze", UNIT_REPORTS).read()
