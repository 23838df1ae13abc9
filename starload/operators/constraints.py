"""Primary key, foreign key and length constraint checks for the gold star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, first, inline, lit, struct, when

from starload.datasets import MAX_LENGTHS, TableSpec
from starload.functions.text import exceeds_length, stored_length
from starload.functions.values import any_of, first_matching_label
from starload.operators.joins import salted_join


@dataclass(frozen=True)
class ConstraintAudit:
    """The input row count for a table and the number of violating rows per constraint type."""

    rows: int
    violations: Mapping[str, int]

    @property
    def violating_rows(self) -> int:
        return sum(self.violations.values())


class ConstraintError(Exception):
    """Raised when a load is rejected. `audits` holds the results for every table in the load."""

    def __init__(self, audits: Mapping[TableSpec, ConstraintAudit]):
        violations = {
            spec.name: audit.violations
            for spec, audit in audits.items()
            if audit.violations
        }
        super().__init__(f"load refused, rows violate constraints: {violations}")
        self.audits = audits


def primary_key_violation(key: Sequence[str], rows_per_key: Column) -> Column:
    """Return 'null_key' or 'duplicate' for an invalid primary key, otherwise null."""
    has_null_key = any_of([col(name).isNull() for name in key])
    return first_matching_label(
        {"null_key": has_null_key, "duplicate": rows_per_key > 1}
    )


def find_orphan_rows(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Return rows whose non-null `facility_id` is missing from the plant dimension."""
    non_null_df = df.filter(col("facility_id").isNotNull())
    return salted_join(
        non_null_df, plants.select("facility_id"), ["facility_id"], "left_anti"
    )


def find_length_violations(
    df: DataFrame, limits: Mapping[str, int], *keep_columns: str
) -> DataFrame:
    """Return one row for each value that exceeds its length limit.

    The output contains `keep_columns`, `column_name`, `text_length` and `max_length`.
    """
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            stored_length(col(name)).alias("text_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    return (
        df.filter(
            any_of([exceeds_length(col(name), limit) for name, limit in limits.items()])
        )
        .select(*keep_columns, inline(array(*length_structs)))
        .filter(col("text_length") > col("max_length"))
    )


def audit_constraints(
    df: DataFrame, spec: TableSpec, plants: DataFrame | None
) -> ConstraintAudit:
    """Check all constraints of `spec` in one pass, counting only each row's first violation."""
    checked_df = _validate_keys(df, spec)
    if plants is not None and "facility_id" in spec.columns:
        # Pre-aggregate by plant to avoid joining individual readings to the dimension.
        plant_counts = checked_df.groupBy("facility_id", "violation").agg(
            F.sum("rows").alias("rows")
        )
        known_plants = plants.select("facility_id", lit(True).alias("known"))
        violation = coalesce("violation", when(col("known").isNull(), "unknown_plant"))
        checked_df = plant_counts.join(known_plants, "facility_id", "left").withColumn(
            "violation", violation
        )
    counts = dict(checked_df.groupBy("violation").sum("rows").collect())
    violations = {kind: count for kind, count in counts.items() if kind}
    return ConstraintAudit(sum(counts.values()), violations)


def filter_valid_rows(df: DataFrame, spec: TableSpec, plants: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints of the fact table `spec`."""
    valid_df = _validate_keys(df, spec).filter(col("violation").isNull())
    if "facility_id" in spec.columns:
        valid_df = salted_join(
            valid_df, plants.select("facility_id"), ["facility_id"], "left_semi", df
        )
    return valid_df.select(*spec.columns)


def _validate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key with its `rows` count and any primary key or length `violation`."""
    value_aggs = [
        first(name).alias(name) for name in spec.columns if name not in spec.key
    ]
    per_key_df = df.groupBy(*spec.key).agg(F.count("*").alias("rows"), *value_aggs)
    limited_columns = [name for name in spec.columns if name in MAX_LENGTHS]
    too_long = any_of(
        [exceeds_length(col(name), MAX_LENGTHS[name]) for name in limited_columns]
    )
    violation = coalesce(
        primary_key_violation(spec.key, col("rows")), when(too_long, "too_long")
    )
    return per_key_df.withColumn("violation", violation)
