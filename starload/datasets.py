"""The data model: specs for the shared tables and the three datasets that populate them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme with one `<name>=<value>` directory per value of a SQL expression."""

    name: str
    expression: str


NUM_BUCKETS = 16

BY_MONTH = PartitionSpec("month_start", "trunc(period, 'month')")
BY_DAY = PartitionSpec("day", "period")
BY_FACILITY = PartitionSpec(
    "plant_bucket", f"pmod(xxhash64(facility_id), {NUM_BUCKETS})"
)
# Run IDs increase over time, so concurrent runs usually share a bucket.
BY_RUN = PartitionSpec("run_bucket", f"pmod(run_id div 1024, {NUM_BUCKETS})")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, primary key and partitioning."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    split: PartitionSpec | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def without(self, *names: str) -> TableSpec:
        """Return a copy of this spec without the given columns."""
        columns = {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
        return replace(self, columns=columns)

    def with_source_seq(self) -> TableSpec:
        """Return a copy with `source_seq`, the `seq` of the record that last wrote each row.

        The column is null for rows stored without it.
        """
        return replace(self, columns={**self.columns, "source_seq": "bigint"})


@dataclass(frozen=True, eq=False)
class DatasetSpec:
    """A dataset from the remote service, with its required fields and target tables.

    `id_fields` and the period together identify a reading. If `refuses_repeats` is set, runs that
    contain duplicate readings are rejected.
    """

    name: str
    feed: TableSpec
    fact: TableSpec
    required_keys: tuple[str, ...]
    id_fields: tuple[str, ...]
    refuses_repeats: bool = False

    @property
    def has_plants(self) -> bool:
        return "facility" in self.id_fields

    @property
    def max_lengths(self) -> dict[str, int]:
        """The length limit of each record field that this dataset stores in a gold table."""
        fields = (*self.id_fields, "facility_name") if self.has_plants else ()
        return {
            field: MAX_LENGTHS[GOLD_COLUMN_NAMES.get(field, field)] for field in fields
        }


# Record field -> source JSON key.
RECORD_KEYS = {
    "period": "period",
    "facility": "facility",
    "facility_name": "facilityName",
    "generator": "generator",
    "outage": "outage",
    "outage_units": "outage-units",
}

# Record fields that are renamed in the gold tables.
GOLD_COLUMN_NAMES = {"facility": "facility_id", "facility_name": "plant_name"}

# Maximum length, in characters, of each gold string column.
MAX_LENGTHS = {"facility_id": 50, "generator": 100, "plant_name": 255}

REFRESH_RUNS = TableSpec(
    "refresh_runs",
    {
        "run_id": "bigint",
        "dataset": "string",
        "requested_at": "timestamp_ntz",
        "has_key": "boolean",
    },
    key=("run_id",),
)

API_PAGES = TableSpec(
    "api_pages",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "dataset": "string",
        "page_offset": "bigint",
        "page_length": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
)

DATA_REQUESTS = TableSpec(
    "data_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "dataset": "string",
        "period": "string",
        "facility_id": "string",
        "row_limit": "bigint",
        "row_offset": "bigint",
    },
    key=("request_id",),
)

# Untyped records. A higher `seq` supersedes a lower one, and rows with equal `seq` are duplicates.
_FEED_COLUMNS = {
    "seq": "bigint",
    **dict.fromkeys(RECORD_KEYS, "string"),
    "received_at": "timestamp_ntz",
}

GENERATOR_FEED = TableSpec("generator_feed", _FEED_COLUMNS)
FACILITY_FEED = TableSpec("facility_feed", _FEED_COLUMNS).without("generator")
NATIONAL_FEED = TableSpec("national_feed", _FEED_COLUMNS).without(
    "facility", "facility_name", "generator"
)

# A record supersedes those with a lower (run_id, seq). Records ingested from a feed have no run_id.
SILVER = TableSpec(
    "silver",
    {
        "run_id": "bigint",
        "seq": "bigint",
        **dict.fromkeys(RECORD_KEYS, "string"),
        "outage": "double",
    },
)

FACILITY_DIM = TableSpec(
    "dim_facilities",
    {"facility_id": "string", "plant_name": "string"},
    key=("facility_id",),
)

FACILITY_FACT = TableSpec(
    "fact_facility_outages",
    {"period": "date", "facility_id": "string", "outage": "double"},
    key=("period", "facility_id"),
    split=BY_MONTH,
)

GENERATOR_FACT = TableSpec(
    "fact_generator_outages",
    {
        "period": "date",
        "facility_id": "string",
        "generator": "string",
        "outage": "double",
    },
    key=("period", "facility_id", "generator"),
    split=BY_MONTH,
)

NATIONAL_FACT = TableSpec(
    "fact_us_outages",
    {"period": "date", "outage": "double"},
    key=("period",),
)

GOLD_TABLES = (FACILITY_DIM, FACILITY_FACT, GENERATOR_FACT, NATIONAL_FACT)

# The gold columns that identify a generating unit.
GENERATOR_KEY = ("facility_id", "generator")

FACILITY = DatasetSpec(
    "facility-nuclear-outages",
    FACILITY_FEED,
    FACILITY_FACT,
    required_keys=("period", "outage", "facility"),
    id_fields=("facility",),
)

GENERATOR = DatasetSpec(
    "generator-nuclear-outages",
    GENERATOR_FEED,
    GENERATOR_FACT,
    required_keys=("period", "outage", "facility"),
    id_fields=("facility", "generator"),
)

NATIONAL = DatasetSpec(
    "us-nuclear-outages",
    NATIONAL_FEED,
    NATIONAL_FACT,
    required_keys=("period", "outage"),
    id_fields=(),
    refuses_repeats=True,
)

DATASETS = (FACILITY, GENERATOR, NATIONAL)
DATASET_NAMES = tuple(dataset.name for dataset in DATASETS)
DEFAULT_DATASET = FACILITY


def get_dataset(name: str | None) -> DatasetSpec:
    """Look up a dataset by exact name, or return the default dataset if `name` is `None`."""
    if name is None:
        return DEFAULT_DATASET
    if name not in DATASET_NAMES:
        raise ValueError(
            f"unknown dataset {name!r}; choose from {', '.join(DATASET_NAMES)}"
        )
    return DATASETS[DATASET_NAMES.index(name)]
