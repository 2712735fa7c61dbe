"""Vault loads: full reload, incremental load and resuming a stopped load.

Order of work, so that a failure never leaves half-checked rows behind:

1. compute all eight deltas against the stored tables and write them to a
   folder of the run beside them (this fixes their rows: an anti-join delta
   evaluated again after its own append would come back empty, and a lost
   executor must not change what is appended);
2. run the integrity checks on stored plus new rows;
3. append hubs first, then satellites and links, by moving the written files
   into the tables; a full reload moves them into the tables' place.

Appends are idempotent per table (each delta excludes what is stored), so a
load that stopped part way is resumed by running it again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vaultwright import schemas
from vaultwright.operators.checks import IntegrityError, new_row_violations, violations
from vaultwright.operators.vault import CHECKED_DELTA_BUILDERS
from vaultwright.operators.vault_reads import vault_row_counts
from vaultwright.session import run_concurrently
from vaultwright.sources.tables import TableStore, Warehouse, no_rows

DEFAULT_RECORD_SOURCE = "character_api"


def current_load_ts() -> datetime:
    """One load time for a whole batch: now, in UTC, without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class LoadResult:
    rows_added: dict
    row_counts: dict

    def as_rows(self) -> list[tuple]:
        return [(t, self.rows_added[t], self.row_counts[t]) for t in schemas.VAULT_TABLES]


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    """The eight vault tables as stored; a missing table reads as empty."""
    return {t: store.read_or_empty(t, schemas.VAULT[t]) for t in schemas.VAULT_TABLES}


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: no_rows(spark, schemas.VAULT[t]) for t in schemas.VAULT_TABLES}


def compute_deltas(stg: DataFrame, stored: dict[str, DataFrame] | None, load_ts, record_source: str) -> dict[str, DataFrame]:
    """The rows each of the eight loads would append (lazy). ``stored`` is None for an empty vault."""
    stored = stored or dict.fromkeys(schemas.VAULT_TABLES)
    return {t: CHECKED_DELTA_BUILDERS[t](stg, stored[t], load_ts, record_source) for t in schemas.VAULT_TABLES}


def materialize_deltas(spark: SparkSession, deltas: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every delta under ``folder`` and read it back, cutting its lineage."""
    out = TableStore(spark, folder)
    run_concurrently([lambda t=t, df=df: out.overwrite(df, t) for t, df in deltas.items()])
    return {t: out.read(t, df.schema) for t, df in deltas.items()}


CHECK_SCOPES = ("stored_and_new", "new_only")


def prepare_load(stg: DataFrame, stored: dict[str, DataFrame] | None, load_ts, record_source: str,
                 folder: str, check_scope: str = "stored_and_new") -> dict[str, DataFrame]:
    """Deltas written under ``folder``, after the integrity checks. Raises IntegrityError.

    ``check_scope`` 'stored_and_new' checks the stored rows plus the new ones;
    'new_only' checks only what the new rows would break, which is the same
    verdict when the stored tables are already valid and avoids aggregating
    the whole vault. ``stored`` is None for an empty vault: every row is new,
    and the deltas alone are checked.
    """
    if check_scope not in CHECK_SCOPES:
        raise ValueError(f"check_scope must be one of {CHECK_SCOPES}")
    spark = stg.sparkSession
    # Each delta reads only the staging columns it needs from the columnar
    # source; caching staging would copy far more than the loads read.
    deltas = materialize_deltas(spark, compute_deltas(stg, stored, load_ts, record_source), folder)
    if stored is None:
        problems = violations(deltas)
    elif check_scope == "new_only":
        problems = new_row_violations(stored, deltas)
    else:
        problems = violations({t: stored[t].unionByName(deltas[t]) for t in schemas.VAULT_TABLES})
    if problems:
        raise IntegrityError("vault load refused: " + "; ".join(problems))
    return deltas


def table_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of the eight tables, in one job."""
    return {r.table_name: r.row_count for r in vault_row_counts(tables).collect()}


HUB_TABLES = ("hub_character", "hub_location", "hub_species")


def append_in_order(warehouse: Warehouse, folders: dict[str, str]) -> None:
    """Append the rows written in ``folders`` to hubs first, then to satellites and links; tables within a tier in parallel."""
    hubs = [t for t in HUB_TABLES if t in folders]
    rest = [t for t in schemas.VAULT_TABLES if t in folders and t not in HUB_TABLES]
    for tier in (hubs, rest):
        run_concurrently([lambda t=t: warehouse.vault.append_written(folders[t], t) for t in tier])


def incremental_load(stg: DataFrame, warehouse: Warehouse, load_ts=None,
                     record_source: str = DEFAULT_RECORD_SOURCE, check_scope: str = "stored_and_new") -> LoadResult:
    """Append new hub keys, satellite versions and links; stored rows never change."""
    load_ts = load_ts or current_load_ts()
    stored = stored_tables(warehouse.vault)
    fresh = TableStore(stg.sparkSession, f"{warehouse.vault.root}/_fresh/load-{uuid.uuid4().hex[:12]}")
    added = table_counts(prepare_load(stg, stored, load_ts, record_source, fresh.root, check_scope))
    append_in_order(warehouse, {t: fresh.path(t) for t in schemas.VAULT_TABLES if added[t] or not warehouse.vault.exists(t)})
    counts = table_counts(stored_tables(warehouse.vault))
    return LoadResult(added, counts)


def vault_init(warehouse: Warehouse, reset: bool = True) -> None:
    """Create the namespaces if missing and, with ``reset``, recreate the eight vault tables empty.

    Without ``reset`` only missing tables are created, so stored history stays.
    """
    warehouse.create_namespaces()
    for t in schemas.VAULT_TABLES:
        if reset or not warehouse.vault.exists(t):
            warehouse.vault.create_empty(t, schemas.VAULT[t])


def full_reload(stg: DataFrame, warehouse: Warehouse, load_ts=None,
                record_source: str = DEFAULT_RECORD_SOURCE) -> LoadResult:
    """Replace the eight vault tables by what staging alone gives.

    The rows are computed against empty tables, written beside the stored ones and checked; a failed check
    leaves the vault as it was. Then the namespaces are created if missing, and the written tables take
    the place of the stored ones, hubs first, without being copied again.
    """
    load_ts = load_ts or current_load_ts()
    fresh = TableStore(stg.sparkSession, f"{warehouse.vault.root}/_fresh/reload-{uuid.uuid4().hex[:12]}")
    prepare_load(stg, None, load_ts, record_source, fresh.root)
    warehouse.create_namespaces()
    warehouse.vault.replace_by({t: fresh.path(t) for t in schemas.VAULT_TABLES})
    counts = table_counts(stored_tables(warehouse.vault))
    return LoadResult(dict(counts), counts)


def resume_load(stg: DataFrame, warehouse: Warehouse, load_ts=None,
                record_source: str = DEFAULT_RECORD_SOURCE) -> LoadResult:
    """Finish a load that stopped between tables.

    What a stopped attempt already appended is exactly what the anti joins
    find stored (hub keys, satellite (key, hashdiff) pairs, link keys), so
    the incremental load appends only the missing rows and no key is stored
    twice.
    """
    return incremental_load(stg, warehouse, load_ts, record_source)


def result_frame(spark: SparkSession, result: LoadResult, with_added: bool = True) -> DataFrame:
    if with_added:
        return spark.createDataFrame(result.as_rows(), "table_name string, rows_added bigint, row_count bigint")
    return spark.createDataFrame([(t, result.row_counts[t]) for t in schemas.VAULT_TABLES],
                                 "table_name string, row_count bigint")

