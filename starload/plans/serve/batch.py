"""Serve a table of requests in a single batch job instead of one query per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starload.datasets import (
    DATA_REQUESTS,
    DEFAULT_DATASET,
    NATIONAL,
    FACILITY_DIM,
    GENERATOR_FACT,
)
from starload.functions.casts import parse_period
from starload.functions.text import null_if_empty
from starload.functions.values import any_of, band, first_matching_label, month_start
from starload.operators.dealing import GroupSizes
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.ordering import with_row_position, top_rows
from starload.plans.serve.single import ALL_PLANTS, DEFAULT_LIMIT, MAX_LIMIT
from starload.plans.serve.views import (
    SERVED_COLUMNS,
    SERVED_TABLES,
    Star,
    read_dataset,
    newest_first,
)
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

VALID = "ok"

_FILTERS = ("period", "facility_id")
_SELECTION = ("dataset", *_FILTERS)
_DATASET_PLANT_KEY = ("dataset", *FACILITY_DIM.key)
_DATASETS_WITH_PLANTS = [name for name in SERVED_TABLES if name != NATIONAL.name]

# Fields of the segment key. `listing` is the plant id, or null for a whole dataset.
_SEGMENT_FIELDS = {
    "dataset": "string",
    "listing": "string",
    "month": "date",
    "day": "date",
    "band": "int",
}

_MAX_BANDS = 64
_SAMPLED_PLANTS_PER_BAND = 32

# Largest per-group limit that Spark applies map-side, before the shuffle.
_BLOCK_ROWS = 1000

# Segments of up to this many rows can be ranked in a single task.
_SMALL_DAY_ROWS = 50_000


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill missing request fields with defaults and normalize all "no filter" values to null."""
    facility_id = col("facility_id")
    return requests.withColumns(
        {
            "dataset": coalesce("dataset", lit(DEFAULT_DATASET.name)),
            "period": null_if_empty(col("period")),
            "facility_id": when(~facility_id.isin("", ALL_PLANTS), facility_id),
            "row_limit": coalesce("row_limit", lit(DEFAULT_LIMIT)),
            "row_offset": zeroifnull("row_offset"),
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, add the validation result as `verdict`, and parse `period` as a date."""

    def is_unsupported_filter(column: str) -> Column:
        unsupported_datasets = [
            name for name, spec in SERVED_TABLES.items() if column not in spec.columns
        ]
        return col(column).isNotNull() & col("dataset").isin(unsupported_datasets)

    parsed_period = parse_period(col("period"))
    verdict = first_matching_label(
        {
            "bad_paging": ~col("row_limit").between(1, MAX_LIMIT)
            | (col("row_offset") < 0),
            "unknown_dataset": ~col("dataset").isin(*SERVED_TABLES),
            "bad_filter": any_of(
                [is_unsupported_filter(column) for column in _FILTERS]
            ),
            "bad_period": col("period").isNotNull() & parsed_period.isNull(),
            VALID: lit(True),
        }
    )
    return with_defaults(requests).withColumns(
        {"verdict": verdict, "period": parsed_period}
    )


def serve_requests(star: Star, requests: DataFrame) -> DataFrame:
    """Return the page for each valid request as `request_id`, `row_no` and the served columns.

    A *listing* is a whole dataset or one requested plant within it. Listings are split into
    *segments*, keyed by the `stretch` column: datasets by day and band (range of plant ids), and
    plants by month, or by day if they are large. A day requested together with a plant always gets
    its own segment.

    Segment row counts determine which segments a page overlaps and at what offset. Only those
    segments are shuffled and ranked, and each request is joined only to the 1,000-row blocks its
    page overlaps. The join is salted to spread requests for a hot page across tasks.
    """
    valid_requests = validate_requests(requests).filter(col("verdict") == VALID)
    plants = materialize(_plant_row_counts(star), "plants")
    sizes = GroupSizes(*plants.agg(*_sum_and_max_count()).first())
    requested = valid_requests.withColumnsRenamed(
        {"facility_id": "listing", "period": "day"}
    )
    listings = _build_listings(
        star, plants, sizes, requested.withColumn("month", lit(None).cast("date"))
    )
    page_blocks = materialize(_page_blocks(valid_requests, listings), "page-shares")

    segments = page_blocks.select("stretch.*")
    ranked = _number_days(
        _filter_to_bands(_build_listings(star, plants, sizes, segments), segments),
        page_blocks,
    )
    block_rows = ranked.withColumn("block", floor((col("place") - 1) / _BLOCK_ROWS))
    row_no = col("place") - col("skipped")
    on_page = row_no.between(1, col("row_limit"))
    page_rows = salted_join(page_blocks, block_rows, ["stretch", "block"]).filter(
        on_page
    )
    return page_rows.select(
        "request_id", row_no.cast("int").alias("row_no"), *SERVED_COLUMNS
    )


def audit_requests(star: Star, requests: DataFrame) -> DataFrame:
    """Return each request's `verdict` and, if it is valid, its total and page row counts."""
    result_counts = union_by_name(
        read_dataset(star, name)
        .cube(*[column for column in _FILTERS if column in spec.columns])
        .agg(count("*").alias("matching_rows"), lit(name).alias("dataset"))
        for name, spec in SERVED_TABLES.items()
    )
    is_valid = col("verdict") == VALID
    count_columns = [
        when(is_valid, col(name)).alias(name) for name in ("matching_rows", "page_rows")
    ]
    audited = _with_results(validate_requests(requests), result_counts)
    return audited.select("request_id", "verdict", *count_columns)


def _with_bands(plants: DataFrame) -> DataFrame:
    """Add a `band` that is non-decreasing in plant id, using sampled bounds to balance the bands."""
    facility_id = col("facility_id")
    ids = plants.select(facility_id).dropna().orderBy(xxhash64(facility_id))
    sample = sorted(
        value for (value,) in ids.limit(_MAX_BANDS * _SAMPLED_PLANTS_PER_BAND).collect()
    )
    bounds = sample[::_SAMPLED_PLANTS_PER_BAND][1:]
    return plants.withColumn("band", band(facility_id, bounds) if bounds else lit(0))


def _plant_rows(star: Star) -> DataFrame:
    """Union all datasets that have a plant id, dropping `plant_name`."""
    tables = (
        star.read(SERVED_TABLES[name]).withColumn("dataset", lit(name))
        for name in _DATASETS_WITH_PLANTS
    )
    return union_by_name(tables).drop("plant_name")


def _plant_row_counts(star: Star) -> DataFrame:
    """Return the row `count` per dataset and known plant, with the plant's name and `band`."""
    counts = _plant_rows(star).groupBy(*_DATASET_PLANT_KEY).count()
    return _with_bands(star.read(FACILITY_DIM)).join(counts, "facility_id")


def _build_listings(
    star: Star, plants: DataFrame, sizes: GroupSizes, requested: DataFrame
) -> DataFrame:
    """Return each served row once per segment it belongs to, with the segment key fields.

    Plant listings include only the `requested` segments: a `day`, a `month`, or all segments if both
    are null. `in_listing` is false for day segments that duplicate rows of a month segment.
    """
    plant_requests = requested.dropna(subset="listing").withColumnRenamed(
        "listing", "facility_id"
    )
    requested_periods = plant_requests.groupBy(*_DATASET_PLANT_KEY).agg(
        collect_set("day").alias("days"),
        collect_set("month").alias("months"),
        bool_or(col("day").isNull()).alias("undated"),
    )
    is_large = col("is_large")
    undated = col("undated")
    plants = plants.withColumn("is_large", col("count") > _SMALL_DAY_ROWS).drop("count")
    plants = materialize(
        plants.join(requested_periods, list(_DATASET_PLANT_KEY), "left"), "asked-plants"
    )
    enriched = salted_join(_plant_rows(star), plants, _DATASET_PLANT_KEY, sizes=sizes)

    grain = col("cut")
    period = col("period")
    month = month_start(col("period"))
    in_months = (
        period.isNull() | (F.size("months") == 0) | array_contains("months", month)
    )
    grain_conditions = {
        "band": lit(True),
        "day": (undated & is_large) | array_contains("days", period),
        "month": undated & ~is_large & in_months,
    }
    listings = (
        enriched.withColumn("cut", explode(lit(list(grain_conditions))))
        .filter(
            any_of(
                [
                    (grain == name) & condition
                    for name, condition in grain_conditions.items()
                ]
            )
        )
        .select(
            "dataset",
            when(grain != "band", col("facility_id")).alias("listing"),
            when(grain == "month", month).alias("month"),
            when(grain != "month", period).alias("day"),
            when(grain == "band", col("band")).alias("band"),
            ((grain != "day") | is_large).alias("in_listing"),
            *SERVED_COLUMNS,
        )
    )
    national_columns = {
        "dataset": lit(NATIONAL.name),
        "day": period,
        "in_listing": lit(True),
    }
    return union_by_name(
        [listings, star.read(NATIONAL.fact).withColumns(national_columns)]
    )


def _page_blocks(valid_requests: DataFrame, listed: DataFrame) -> DataFrame:
    """Return one row per request, segment (`stretch`) and `block` that the request's page overlaps.

    `skipped` is the page's offset within the segment, negative if the page starts in an earlier
    segment. `count` is the segment's row count.
    """
    listing = col("listing")
    month = col("month")
    day = col("day")
    row_count = col("count")
    rows_before = col("rows_before")
    skipped = col("skipped")
    listing_window = Window.partitionBy("dataset", listing).orderBy(
        month.desc(), day.desc(), "band"
    )
    day_window = Window.partitionBy("dataset", listing, month, day).orderBy("band")

    def build_lookup(period: Column, offset_column: str) -> Column:
        selection = _selection_key(col("dataset"), period.cast("date"), listing)
        return struct(selection, col(offset_column).alias("rows_before"))

    # A segment is looked up through its full listing or by date. The dimension has no dates.
    in_listing = col("in_listing")
    lookups = array(
        when(in_listing, build_lookup(lit(None), "before_in_listing")),
        when(month.isNull(), build_lookup(day, "before_in_day")),
    )
    # Bucket by offset so that a request joins only to segments its page could overlap.
    offset_buckets = _block_range(
        greatest(rows_before - MAX_LIMIT + 1, lit(0)),
        rows_before + row_count,
        MAX_LIMIT,
    )
    segments = (
        listed.groupBy(*_SEGMENT_FIELDS, in_listing)
        .count()
        .withColumn(
            "before_in_listing",
            F.sum(when(in_listing, row_count)).over(listing_window) - row_count,
        )
        .withColumn("before_in_day", F.sum(row_count).over(day_window) - row_count)
        .select(_segment_key(), row_count, inline(array_distinct(lookups)))
        .withColumn("depth", explode(offset_buckets))
    )
    offset_bucket = floor(col("row_offset") / MAX_LIMIT).alias("depth")
    pages = valid_requests.select(
        "*", _selection_key(*map(col, _SELECTION)), offset_bucket
    )
    start = greatest(skipped, lit(0))
    end = least(row_count, skipped + col("row_limit"))
    block = explode(_block_range(start, end, _BLOCK_ROWS)).alias("block")
    return (
        salted_join(pages, segments, ["selection", "depth"])
        .withColumn("skipped", least(col("row_offset") - rows_before, row_count))
        .filter(start < end)
        .select("request_id", "row_limit", "stretch", row_count, skipped, block)
    )


def _filter_to_bands(listed: DataFrame, segments: DataFrame) -> DataFrame:
    """Keep rows from plant listings and from the bands in `segments`, adding the segment key.

    The broadcast is bounded by the date range: one row of up to `_MAX_BANDS` integers per dataset
    and day.
    """
    day_key = struct("dataset", "day").alias("of_day")
    bands_by_day = segments.groupBy(day_key).agg(collect_set("band").alias("bands"))
    joined = listed.select("*", day_key).join(broadcast(bands_by_day), "of_day")
    is_required = col("band").isNull() | array_contains("bands", col("band"))
    return joined.filter(is_required).select(_segment_key(), *SERVED_COLUMNS)


def _number_days(listed: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the rows spanned by the pages in `shares`, ranked within their segment as `place`.

    A small segment is ranked in a single task. A large one is limited to its first block before the
    shuffle, or uses a distributed sort if a page extends past that block.
    """
    strategy = first_matching_label(
        {
            "small": F.max("count") <= _SMALL_DAY_ROWS,
            "shallow": F.max("block") == 0,
            "deep": lit(True),
        }
    )
    segments = shares.groupBy("stretch").agg(
        strategy.alias("kind"),
        F.max("count").alias("count"),
        F.min(col("skipped") + 1).alias("first_place"),
        F.max(col("skipped") + col("row_limit")).alias("last_place"),
    )
    strategies, total_rows, max_rows = segments.agg(
        collect_set("kind"), *_sum_and_max_count()
    ).first()
    if max_rows > _SMALL_DAY_ROWS:
        # Materialize because each strategy rescans the rows and samples them for hot keys.
        listed = materialize(listed, "reached-rows")

    def filter_by_strategy(name: str) -> DataFrame:
        selected_segments = segments.filter(col("kind") == name).drop("kind", "count")
        return salted_join(
            listed,
            selected_segments,
            ["stretch"],
            sizes=GroupSizes(total_rows, max_rows),
        )

    order = newest_first(GENERATOR_FACT)
    ranked_dfs = [
        top_rows(
            filter_by_strategy("small"), ["stretch"], order, _SMALL_DAY_ROWS, "place"
        )
    ]
    if "shallow" in strategies:
        ranked_dfs.append(
            top_rows(
                filter_by_strategy("shallow"), ["stretch"], order, _BLOCK_ROWS, "place"
            )
        )
    if "deep" in strategies:
        ranked_dfs.append(_number_segment_rows(filter_by_strategy("deep")))
    return union_by_name(ranked_dfs).filter(
        col("place").between(col("first_place"), col("last_place"))
    )


def _number_segment_rows(rows: DataFrame) -> DataFrame:
    """Add `place`, the 1-based row number within each segment. Scales to any segment size."""
    numbered = with_row_position(rows, ["stretch", *newest_first(GENERATOR_FACT)])
    segment_starts = numbered.groupBy("stretch").agg(F.min("position").alias("start"))
    row_number = col("position") - col("start") + 1
    return salted_join(numbered, segment_starts, ["stretch"]).select(
        *rows.columns, row_number.alias("place")
    )


def _sum_and_max_count() -> list[Column]:
    return [zeroifnull(F.sum("count")), zeroifnull(F.max("count"))]


def _block_range(first: Column, end: Column, size: int) -> Column:
    """Return the indices of the `size`-row blocks that cover the row range [`first`, `end`)."""
    return sequence(floor(first / size), floor((end - 1) / size))


def _segment_key() -> Column:
    """Build a null-safe struct key that identifies a segment.

    The key is cast to the type it has when read back from a file. Otherwise a join would add an
    implicit cast, and the window after that join would need another shuffle.
    """
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEGMENT_FIELDS.items()
    )
    return struct(*_SEGMENT_FIELDS).cast(f"struct<{fields}>").alias("stretch")


def _selection_key(*values: Column) -> Column:
    """Build a null-safe struct key from a dataset and its filters."""
    fields = [value.alias(name) for name, value in zip(_SELECTION, values)]
    return struct(*fields).alias("selection")


def _with_results(requests: DataFrame, result_counts: DataFrame) -> DataFrame:
    """Join each request to the row count for its dataset and filters, and compute `page_rows`."""
    selection = _selection_key(*map(col, _SELECTION))
    matching_rows = col("matching_rows")
    skipped = least(greatest("row_offset", lit(0)), matching_rows)
    counts = result_counts.select(selection, matching_rows)
    return (
        salted_join(requests.select("*", selection), counts, ["selection"], "left")
        .fillna({"matching_rows": 0})
        .withColumn("page_rows", least(matching_rows - skipped, "row_limit"))
    )


def serve_data_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all landed data requests. Invalid requests return no rows and do not affect the rest."""
    landing_zone = Landed(spark, data_dir)
    return serve_requests(landing_zone, landing_zone.read(DATA_REQUESTS))


def audit_data_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation result and row counts for each landed data request."""
    landing_zone = Landed(spark, data_dir)
    return audit_requests(landing_zone, landing_zone.read(DATA_REQUESTS))
