"""Vault loads that go on without the records that would block them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.operators.loadable import REASONS, with_reasons
from vaultwright.plans.ingest import ingest_pages_to_staging
from vaultwright.plans.vault_load import DEFAULT_RECORD_SOURCE, LoadResult, incremental_load
from vaultwright.sources.tables import TableStore, Warehouse


def load_accepted(stg: DataFrame, warehouse: Warehouse, aside: TableStore, name: str, load_ts=None,
                  record_source: str = DEFAULT_RECORD_SOURCE) -> tuple[LoadResult, dict[str, int]]:
    """Load the rows that the vault can take together, and store the others with their reasons as ``name`` in ``aside``.

    Returns the load's result and the number of rows per reason; a row counts under each of its reasons.
    """
    judged = aside.materialize(with_reasons(stg), f"{name}_judged")
    refused = aside.materialize(judged.where(F.size("reasons") > 0), name)
    found = {r["reason"]: r["count"] for r in refused.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    result = incremental_load(judged.where(F.size("reasons") == 0).drop("reasons"), warehouse, load_ts, record_source)
    return result, {reason: found.get(reason, 0) for reason in REASONS}


def load_pages_with_quarantine(pages: DataFrame, warehouse: Warehouse, load_ts=None,
                               record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Landed pages into staging and the vault; returns (item, row_count) for each vault table and each reason.

    Unreadable pages and refused records stay in the warehouse's quarantine area.
    """
    stg = ingest_pages_to_staging(pages, warehouse)
    result, refused = load_accepted(stg, warehouse, warehouse.quarantine, "staged_characters", load_ts, record_source)
    counts = [(t, result.rows_added[t]) for t in schemas.VAULT_TABLES] + list(refused.items())
    return pages.sparkSession.createDataFrame(counts, "item string, row_count bigint")
