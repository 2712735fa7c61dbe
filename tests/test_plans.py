"""Writing jobs: ingest, mart refresh and the end-to-end refresh on invented pages."""

import datetime as dt

import pytest

from tests.fixtures import EDGE_ROWS, page_body, record_json
from vaultwright import schemas
from vaultwright.plans import ingest, marts_refresh, refresh, vault_load
from vaultwright.session import work_dir
from vaultwright.sources.tables import Warehouse

FEED = "https://example.test/chars?shard=3"
T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def pages(spark, records_per_page, bad_last=False):
    rows = []
    for i, recs in enumerate(records_per_page):
        nxt = f"{FEED}&page={i + 2}" if i + 1 < len(records_per_page) else None
        rows.append((i + 1, FEED, i + 1, FEED if i == 0 else f"{FEED}&page={i + 1}", T, page_body(recs, nxt)))
    if bad_last:
        # A made-up HTML error page landed for one more page.
        rows.append((99, FEED, len(rows) + 1, f"{FEED}&page=x", T, "<html>503</html>"))
    return spark.createDataFrame(rows, schemas.API_PAGES)


def test_ingest_quarantines_and_refuses_empty(spark):
    wh = Warehouse.at(spark, work_dir(spark, "t-ingest"))
    recs = [record_json(r) for r in EDGE_ROWS]
    stg = ingest.ingest_pages_to_staging(pages(spark, [recs[:4], recs[4:]], bad_last=True), wh)
    assert stg.count() == 8 and stg.schema == schemas.STAGING
    assert [r.page_id for r in wh.quarantine.read("api_pages").collect()] == [99]
    with pytest.raises(ingest.EmptyExtractError):
        ingest.ingest_pages_to_staging(pages(spark, [[]]), wh)
    assert wh.staging.read(ingest.STAGING_TABLE).count() == 8  # left unchanged


def test_refresh_marts_stores_typed_tables(spark):
    wh = Warehouse.at(spark, work_dir(spark, "t-marts"))
    stg = ingest.ingest_pages_to_staging(pages(spark, [[record_json(r) for r in EDGE_ROWS]]), wh)
    counts = {r.mart_name: r.row_count for r in marts_refresh.refresh_marts(stg, wh).collect()}
    assert counts == {"character_distribution": 7, "location_population": 8, "species_survival": 6,
                      "character_migration": 8, "top_locations": 8, "data_quality": 1}
    types = dict(wh.marts.read("top_locations").dtypes)
    assert types == {"location_name": "string", "total_characters": "int", "top_origin_rank": "int",
                     "top_current_rank": "int"}
    assert dict(wh.marts.read("character_migration").dtypes)["is_moved"] == "boolean"


def test_end_to_end_refresh(spark):
    recs = [record_json(r) for r in EDGE_ROWS]
    wh = Warehouse.at(spark, work_dir(spark, "t-e2e"))
    ok = refresh.end_to_end_refresh(pages(spark, [recs]), wh, dt.datetime(2024, 1, 1), "fixture")
    rows = {r.target: (r.row_count, r.status) for r in ok.report.collect()}
    assert ok.vault_error is None and len(rows) == 15
    assert rows["staged_characters"] == (8, "written") and rows["hub_character"] == (7, "written")
    # One more version of a character is fine ...
    again = refresh.end_to_end_refresh(pages(spark, [recs, [dict(recs[0], status="Dead")]]), wh,
                                       dt.datetime(2024, 1, 2), "fixture")
    assert again.vault_error is None
    assert {r.target: r.row_count for r in again.report.collect()}["satellite_character_details"] == 8
    # ... but a record repeated on two pages with two new versions refuses the vault load, while
    # staging and marts are still written.
    dups = [dict(recs[1], status="Alive"), dict(recs[1], status="unknown")]
    bad = refresh.end_to_end_refresh(pages(spark, [recs, dups]), wh, dt.datetime(2024, 1, 3), "fixture")
    rows = {r.target: (r.row_count, r.status) for r in bad.report.collect()}
    assert bad.vault_error is not None
    assert rows["staged_characters"] == (10, "written") and rows["character_migration"] == (10, "written")
    assert rows["satellite_character_details"] == (8, "unchanged")
    with pytest.raises(Exception):
        bad.raise_for_vault()
    assert vault_load.table_counts(vault_load.stored_tables(wh.vault))["satellite_character_details"] == 8
