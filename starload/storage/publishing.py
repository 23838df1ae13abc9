"""Write-audit-publish for the gold star schema.

The dimension is published first. Plants are never deleted from it, so existing facts still join
to it until the new facts are published.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starload.datasets import GOLD_TABLES, FACILITY_DIM, TableSpec
from starload.operators.constraints import (
    ConstraintAudit,
    ConstraintError,
    audit_constraints,
    find_orphan_rows,
)
from starload.operators.merging import upsert
from starload.session import concurrently
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.table import StagedWrite
from starload.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def replace_facts(
    warehouse: Warehouse,
    facts: Mapping[TableSpec, DataFrame],
    plants: DataFrame | None = None,
    after_dimension: Callable[[], None] | None = None,
) -> dict[TableSpec, ConstraintAudit]:
    """Upsert `plants` into the dimension, then atomically overwrite each table in `facts`.

    If any incoming row violates a constraint, `ConstraintError` is raised and no table changes.
    Tables with no incoming rows are left unchanged. `after_dimension` is called before the first
    fact is published. Use `resume_load` to finish a load interrupted after any table has changed.
    """
    offers = dict(facts) if plants is None else {FACILITY_DIM: plants, **facts}
    staged_writes: dict[TableSpec, StagedWrite] = {}
    try:
        audits = _stage_and_audit(warehouse, offers, staged_writes)
        if any(audit.violations for audit in audits.values()):
            raise ConstraintError(audits)
    except Exception:
        for staged in staged_writes.values():
            staged.discard()
        raise

    for spec in offers:
        if not audits[spec].rows:
            staged_writes.pop(spec).discard()
    for spec in offers:
        if spec in staged_writes:
            staged_writes[spec].seal()
    if FACILITY_DIM in staged_writes:
        warehouse.gold(FACILITY_DIM).publish(staged_writes.pop(FACILITY_DIM))
    if after_dimension:
        after_dimension()
    for spec, staged in staged_writes.items():
        warehouse.gold(spec).publish(staged)
    return audits


def resume_load(warehouse: Warehouse) -> list[str]:
    """Publish the audited writes of an interrupted load and return the published table names."""
    published = []
    for spec in GOLD_TABLES:
        table = warehouse.gold(spec)
        if (rows := table.sealed_rows()) is None:
            continue
        # Another load may have replaced the dimension that this fact was audited against.
        has_facility_fk = spec is not FACILITY_DIM and "facility_id" in spec.columns
        if (
            has_facility_fk
            and not find_orphan_rows(rows, warehouse.read(FACILITY_DIM)).isEmpty()
        ):
            logger.warning(
                "the interrupted load of %s has lost its plants; repeat it", spec.name
            )
        elif table.publish_sealed():
            published.append(spec.name)
    return published


def stage_plants(warehouse: Warehouse, plants: DataFrame) -> StagedWrite:
    """Stage a dimension upsert, preserving the `source_seq` streams use to order name updates."""
    dimension = warehouse.gold(FACILITY_DIM.with_source_seq())
    existing = dimension.read()
    incoming = plants.join(existing.drop("plant_name"), "facility_id", "left")
    return dimension.stage(upsert(existing, incoming, FACILITY_DIM.key))


@scratch_scope()
def _stage_and_audit(
    warehouse: Warehouse,
    offers: Mapping[TableSpec, DataFrame],
    drafts: dict[TableSpec, StagedWrite],
) -> dict[TableSpec, ConstraintAudit]:
    """Stage each input, recording its write in `drafts` immediately, and audit the staged rows."""
    dimension = warehouse.gold(FACILITY_DIM)

    def stage_table(spec: TableSpec) -> DataFrame:
        if spec is FACILITY_DIM:
            incoming = materialize(
                offers[FACILITY_DIM].select(*FACILITY_DIM.columns), "plants"
            )
            drafts[FACILITY_DIM] = stage_plants(warehouse, incoming)
            return incoming
        fact = warehouse.gold(spec)
        drafts[spec] = fact.stage(offers[spec])
        return fact.preview(drafts[spec])

    staged_dfs = dict(zip(offers, concurrently(warehouse.spark, stage_table, offers)))
    dim_df = (
        dimension.preview(drafts[FACILITY_DIM])
        if FACILITY_DIM in drafts
        else dimension.read()
    )

    def audit_table(spec: TableSpec) -> ConstraintAudit:
        audit = audit_constraints(
            staged_dfs[spec], spec, None if spec is FACILITY_DIM else dim_df
        )
        logger.info(
            "%s: %d rows offered, violations %s",
            spec.name,
            audit.rows,
            audit.violations,
        )
        return audit

    return dict(zip(offers, concurrently(warehouse.spark, audit_table, offers)))
