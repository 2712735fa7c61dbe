"""Landed pages -> quarantine + replaced staging snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vaultwright import schemas
from vaultwright.session import run_concurrently
from vaultwright.sources.landed_pages import flatten_elements, parse_with_choice, quarantine_rows, usable_elements
from vaultwright.sources.tables import TableStore, Warehouse, conform

STAGING_TABLE = "staged_characters"


class EmptyExtractError(RuntimeError):
    """No record remains in the landed pages; staging is left as it was."""


def write_quarantine(pages: DataFrame, warehouse: Warehouse, name: str = "api_pages",
                     parsed: DataFrame | None = None) -> DataFrame:
    """Store every unusable landing with its reason and return the stored rows."""
    parsed = parsed if parsed is not None else parse_with_choice(pages)
    return warehouse.quarantine.materialize(quarantine_rows(parsed), name)


def ingest_pages_to_staging(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Flatten the chosen landings into staging, replacing the table.

    Two passes run side by side: one stores the unusable landings in the
    quarantine area, the other writes the records. Each decodes the bodies for
    itself: decoded pages are about ten times the size of the stored ones, so
    keeping them for both would need memory for the whole feed. The new
    snapshot takes the place of staging once it is written; without any
    record it is refused and staging is left unchanged.
    """
    parsed = parse_with_choice(pages)
    staging = conform(flatten_elements(usable_elements(pages, parsed), keep=()), schemas.STAGING)
    fresh = TableStore(pages.sparkSession, f"{warehouse.staging.root}/_fresh/ingest-{uuid.uuid4().hex[:12]}")
    _, written = run_concurrently([lambda: write_quarantine(pages, warehouse, parsed=parsed),
                                   lambda: fresh.materialize(staging, STAGING_TABLE)])
    if written.isEmpty():
        raise EmptyExtractError("no record in the landed pages; staging not replaced")
    warehouse.staging.replace_by({STAGING_TABLE: fresh.path(STAGING_TABLE)})
    return warehouse.staging.read(STAGING_TABLE)
