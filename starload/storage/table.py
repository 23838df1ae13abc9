"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties a folder before writing. Here every write goes to a new folder
instead. A numbered manifest under `_versions/` lists the folders that make up the table, and
readers use the highest version, so they never see a partial write:

    <table>/_versions/00000002.json
    <table>/v00000001-<id>/month_start=2024-08-01/part-*.parquet
    <table>/v00000002-<id>/month_start=2024-09-01/part-*.parquet

A table supports one writer at a time. An application deletes only the folders it wrote itself, and
only once they have been superseded for `GRACE_SECONDS`.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starload.datasets import BY_DAY, BY_MONTH, PartitionSpec, TableSpec
from starload.storage.files import Files, NewFolder

logger = logging.getLogger(__name__)

# Retention period for superseded data that readers may still be using.
GRACE_SECONDS = 6 * 3600

# Every 8th append compacts the previous 7, every 64th the previous 63, and so on.
_APPENDS_PER_MERGE = 8

# Beyond this many date ranges, the per-row filter cost outweighs the savings from data skipping.
_MAX_RANGES = 32

_VERSION_FILE = "_version.json"

# Folders published by this application: table path -> folder -> (write folder, time last current).
_own_folders: dict[str, dict[str, tuple[NewFolder, float]]] = {}


@dataclass(frozen=True)
class Version:
    """A table snapshot: its folders and, for a streaming sink, the last committed batch."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    stream_id: str | None = None
    batch_id: int = -1


@dataclass(frozen=True)
class StagedWrite:
    """Unpublished rows written to `folder`, and the version that publishing them would create."""

    folder: NewFolder
    version: Version

    def seal(self) -> None:
        """Mark the staged write as complete and approved, so that a later run can publish it."""
        manifest_path = f"{self.folder.path}/{_VERSION_FILE}"
        if not self.folder.exists(manifest_path):
            self.folder.write_text(manifest_path, json.dumps(asdict(self.version)))

    def discard(self) -> None:
        self.folder.remove()


class Table:
    """The table for `spec` at `path`. Partitions are named by value, months by their first day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        takes_ranges: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._takes_ranges = takes_ranges
        self._files = Files(spark, path)
        self._versions = f"{path}/_versions"

    def split_by(self, split: PartitionSpec) -> Table:
        """Return this table with another partition spec. Daily and monthly layouts can coexist."""
        return Table(self.spark, self.path, replace(self.spec, split=split))

    def taking_ranges(self) -> Table:
        """Return this table with no shuffle on write, for input with few partitions per task."""
        return Table(
            self.spark, self.path, self.spec, takes_ranges=self.spec.split is not None
        )

    def version(self) -> Version:
        """The published version; number 0 if the table does not exist."""
        # Version numbers are contiguous, so an exponential search avoids listing a long history.
        number, step = 0, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self._load(self._version_file(number)) if number else Version()

    def exists(self) -> bool:
        return self.version().number > 0

    def locations(self) -> list[str]:
        """Return the paths of the published folders, for tools that read the files directly."""
        return [self._locate(folder) for folder in self.version().folders]

    def months(self) -> list[str]:
        """Return the table's months, oldest first. Empty unless all data is partitioned by date."""
        months = {_month_of(folder) for folder in self.version().folders}
        return [] if None in months else sorted(months)

    def part(self) -> Column:
        """Return each row's partition value as a string column."""
        return expr(self.spec.split.expression).cast("string")

    def parts_in(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`, bounded by the date or bucket count."""
        return sorted(
            value for (value,) in rows.select(self.part()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        folders = self.version().folders
        if partitions is None or not self.spec.split:
            return self._scan(folders)
        matching, overlapping = self._holding(partitions, folders)
        rows = self._scan(matching + overlapping)
        return rows.filter(self._among(partitions)) if overlapping else rows

    def create(self) -> None:
        """Create an empty table with the spec's schema if it does not exist."""
        if not self.exists():
            folder = self._new_folder(1)
            self._scan([]).write.parquet(folder.path, "append")
            self.publish(StagedWrite(folder, Version(1, [folder.name])))

    def adopt(self, source: str) -> None:
        """Create the table, if missing, as a shallow clone of `source`, which is never modified."""
        if not self.exists():
            source = Files(self.spark, source).absolute(source)
            self.publish(StagedWrite(self._new_folder(1), Version(1, [source])))

    def overwrite(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only `partitions`, with `rows`."""
        self.publish(self.stage(rows, partitions))

    def append(self, rows: DataFrame) -> None:
        self.publish(self.stage_append(rows))

    def stage(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> StagedWrite:
        """Stage an overwrite of the table, or of `partitions`, without publishing it.

        Overlapping folders written with a different partition spec are repartitioned.
        """
        base = self.version()
        if partitions is None:
            return self._write(rows, base, base.folders)
        matching, overlapping = self._holding(partitions, base.folders)
        if overlapping:
            rows = self._with_stored(
                rows, self._scan(overlapping).filter(~self._among(partitions))
            )
        return self._write(rows, base, matching + overlapping)

    def stage_append(self, rows: DataFrame) -> StagedWrite:
        """Stage an append without publishing it.

        Compaction keeps folder count and write amplification logarithmic in the number of appends.
        """
        base, span = self.version(), 1
        while (base.number + 1) % (span * _APPENDS_PER_MERGE) == 0:
            span *= _APPENDS_PER_MERGE
        start = _version_prefix(base.number + 2 - span)
        end = _version_prefix(base.number + 1)
        if to_compact := [folder for folder in base.folders if start < folder < end]:
            rows = self._with_stored(rows, self._scan(to_compact))
        return self._write(rows, base, to_compact)

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read the table as it would be after publishing `staged`."""
        return self._scan(staged.version.folders)

    def added_rows(self, staged: StagedWrite) -> DataFrame | None:
        """Return the rows an unpublished write adds, or None if it also rewrites existing rows."""
        current = set(self.version().folders)
        proposed = set(staged.version.folders)
        return self._scan(sorted(proposed - current)) if current <= proposed else None

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write. Raises `FileExistsError` if another writer committed first."""
        previous_folders = self.version().folders
        staged.seal()
        self._commit(staged.folder.name, staged.version.number)
        self._remove_replaced(staged, {*previous_folders, *staged.version.folders})

    def sealed_rows(self) -> DataFrame | None:
        """Return the rows that `publish_sealed` would publish, or None if nothing is pending."""
        name = self._sealed_folder()
        return self._scan(self._load(self._seal_of(name)).folders) if name else None

    def publish_sealed(self) -> bool:
        """Publish the write, if any, that an earlier run sealed on top of the current version."""
        if name := self._sealed_folder():
            self._commit(name, self._load(self._seal_of(name)).number)
        return name is not None

    def _sealed_folder(self) -> str | None:
        prefix = _version_prefix(self.version().number + 1)
        candidates = [
            name for name in self._files.names(self.path) if name.startswith(prefix)
        ]
        return next(
            (name for name in candidates if self._files.exists(self._seal_of(name))),
            None,
        )

    def _commit(self, folder: str, number: int) -> None:
        self._files.make_folder(self._versions)
        self._files.move(self._seal_of(folder), self._version_file(number))
        logger.info("published version %d of %s", number, self.path)

    def _remove_replaced(self, staged: StagedWrite, live: set[str]) -> None:
        now, owned = time.monotonic(), _own_folders.setdefault(self.path, {})
        owned |= {
            name: (staged.folder, now)
            for name in live
            if name.startswith(staged.folder.name)
        }
        for name, (write_folder, last_used) in list(owned.items()):
            if name in live:
                owned[name] = write_folder, now
            elif now - last_used >= GRACE_SECONDS:
                del owned[name]
                is_shared = any(other is write_folder for other, _ in owned.values())
                write_folder.remove(name.partition("/")[2] if is_shared else None)

    def _write(
        self, rows: DataFrame, base: Version, replaced: list[str]
    ) -> StagedWrite:
        rows = rows.select(*self.spec.columns)
        folder = self._new_folder(base.number + 1)
        try:
            if self.spec.split:
                written = self._write_parts(rows, folder)
            else:
                rows.write.parquet(folder.path, "append")
                written = [folder.name]
        except Exception:
            folder.remove()
            raise
        folders = sorted(set(base.folders).difference(replaced)) + written
        return StagedWrite(
            folder, replace(base, number=base.number + 1, folders=folders)
        )

    def _write_parts(self, rows: DataFrame, folder: NewFolder) -> list[str]:
        # Sorting by key lets readers skip row groups.
        partitioning = self.spec.split
        distributed = (
            self._with_part(rows) if self._takes_ranges else self._rebalanced(rows)
        )
        sorted_rows = distributed.sortWithinPartitions(
            partitioning.name, *self.spec.key
        )
        sorted_rows.write.parquet(folder.path, "append", partitioning.name)
        subdirs = [
            name
            for name in folder.names(folder.path)
            if name.startswith(partitioning.name)
        ]
        return [f"{folder.name}/{name}" for name in subdirs]

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.spec.split.name, expr(self.spec.split.expression))

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows`, coalescing small partitions and splitting large ones across tasks."""
        return self._with_part(rows).hint("rebalance", self.spec.split.name)

    def _with_stored(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        """Union the new `rows` with the `existing` rows that are being rewritten."""
        existing = self._rebalanced(existing) if self._takes_ranges else existing
        return existing.select(*self.spec.columns).unionByName(
            rows.select(*self.spec.columns)
        )

    def _holding(
        self, values: Collection[str], folders: list[str]
    ) -> tuple[list[str], list[str]]:
        """Return folders matching partition `values`, and possible overlaps in other layouts."""
        prefix = f"{self.spec.split.name}="
        targets = {prefix + value for value in values}
        months = {None, *map(_month_of, targets)}
        basenames = {folder: folder.rpartition("/")[2] for folder in folders}
        others = [
            folder for folder, name in basenames.items() if not name.startswith(prefix)
        ]
        matching = [folder for folder, name in basenames.items() if name in targets]
        return matching, [folder for folder in others if _month_of(folder) in months]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            nulls = [
                lit(None).cast(dtype).alias(col)
                for col, dtype in self.spec.columns.items()
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(self.spec.ddl).parquet(
            *map(self._locate, folders)
        )

    def _among(self, partitions: Collection[str]) -> Column:
        # Parquet can skip row groups using ranges on the date column, but not the derived month.
        ranges = _month_ranges(partitions) if self.spec.split == BY_MONTH else []
        if not 0 < len(ranges) <= _MAX_RANGES:
            return self.part().isin(*partitions)
        range_predicate = "period >= DATE '{}' AND period <= last_day(DATE '{}')"
        return expr(" OR ".join(range_predicate.format(*bounds) for bounds in ranges))

    def _locate(self, folder: str) -> str:
        return folder if urlparse(folder).scheme else f"{self.path}/{folder}"

    def _seal_of(self, folder: str) -> str:
        return f"{self.path}/{folder}/{_VERSION_FILE}"

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:08d}.json"

    def _load(self, file: str) -> Version:
        return Version(**json.loads(self._files.read_text(file)))

    def _new_folder(self, number: int) -> NewFolder:
        return NewFolder(self.spark, self.path, _version_prefix(number))


def _version_prefix(number: int) -> str:
    return f"v{number:08d}"


def _month_ranges(partitions: Collection[str]) -> list[tuple[str, str]]:
    """Group consecutive months into (first, last) ranges. Empty if any value is not a month."""
    if not all(
        re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])-01", value) for value in partitions
    ):
        return []
    months = {
        int(value[:4]) * 12 + int(value[5:7]): value for value in sorted(partitions)
    }
    starts = [value for index, value in months.items() if index - 1 not in months]
    ends = [value for index, value in months.items() if index + 1 not in months]
    return list(zip(starts, ends))


def _month_of(folder: str) -> str | None:
    name, _, day = folder.rpartition("/")[2].partition("=")
    return f"{day[:-2]}01" if name in (BY_MONTH.name, BY_DAY.name) else None
