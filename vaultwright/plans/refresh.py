"""The whole warehouse once: landed pages -> staging -> marts, and staging -> vault."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vaultwright import schemas
from vaultwright.operators.checks import IntegrityError
from vaultwright.plans.ingest import STAGING_TABLE, ingest_pages_to_staging
from vaultwright.plans.marts_refresh import refresh_marts
from vaultwright.plans.vault_load import DEFAULT_RECORD_SOURCE, incremental_load
from vaultwright.sources.tables import Warehouse

log = logging.getLogger("vaultwright")


@dataclass
class RefreshResult:
    report: DataFrame               # target, row_count, status (fifteen rows)
    vault_error: Exception | None

    def raise_for_vault(self) -> None:
        if self.vault_error is not None:
            raise self.vault_error


def end_to_end_refresh(pages: DataFrame, warehouse: Warehouse, load_ts=None,
                       record_source: str = DEFAULT_RECORD_SOURCE) -> RefreshResult:
    """Ingest pages, rebuild the marts, then load the new staging into the existing vault.

    Staging and marts are written whatever happens to the vault. A vault load
    that fails its checks changes no vault table; its tables are reported
    'unchanged' and the failure is kept in the result (and logged).
    """
    spark = pages.sparkSession
    warehouse.create_namespaces()
    stg = ingest_pages_to_staging(pages, warehouse)
    mart_counts = {r.mart_name: r.row_count for r in refresh_marts(stg, warehouse).collect()}
    error = None
    try:
        loaded = incremental_load(stg, warehouse, load_ts, record_source)
        vault_rows = [(t, loaded.row_counts[t], "written") for t in schemas.VAULT_TABLES]
    except IntegrityError as exc:
        error = exc
        log.error("vault load failed its checks; vault unchanged: %s", exc)
        vault_rows = [(t, warehouse.vault.read_or_empty(t, schemas.VAULT[t]).count(), "unchanged")
                      for t in schemas.VAULT_TABLES]
    rows = ([(STAGING_TABLE, warehouse.staging.read(STAGING_TABLE).count(), "written")]
            + [(m, mart_counts[m], "written") for m in schemas.MARTS] + vault_rows)
    report = spark.createDataFrame(rows, "target string, row_count bigint, status string")
    return RefreshResult(report, error)
