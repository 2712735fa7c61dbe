"""Rollback, hash audit, the character dimension, episode links, the order vault and loads with a quarantine.

All rows are made up for the tests.
"""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, edge_staging, page_body, record_json
from vaultwright import schemas
from vaultwright.operators.checks import IntegrityError
from vaultwright.operators.dimension import character_dimension
from vaultwright.operators.hash_audit import verify_vault_hashes
from vaultwright.plans import source_vault, vault_load
from vaultwright.plans.quarantined_load import load_pages_with_quarantine
from vaultwright.plans.rollback import roll_back
from vaultwright.session import work_dir
from vaultwright.sources.tables import TableStore, Warehouse

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def md5(*parts) -> str:
    return hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()


@pytest.fixture
def loaded_twice(spark):
    """A vault after two loads: between them, character 1 moves to Mars and 7 appears."""
    wh = Warehouse.at(spark, work_dir(spark, "twice"))
    stg = edge_staging(spark)
    vault_load.incremental_load(stg.where("coalesce(id, 0) <> 7"), wh, FIRST, "made up")
    moved = stg.withColumn("location_name", F.when(F.col("id") == 1, "Mars").otherwise(F.col("location_name")))
    vault_load.incremental_load(moved, wh, SECOND, "made up")
    return wh


def test_rollback_removes_later_loads_and_nothing_else(spark, loaded_twice):
    store = loaded_twice.vault
    counts = vault_load.table_counts(vault_load.stored_tables(store))
    done = {r.table_name: r for r in roll_back(vault_load.stored_tables(store), store, FIRST).collect()}
    assert {t: r.rows_removed + r.row_count for t, r in done.items()} == counts
    assert done["hub_character"].rows_removed == 1 and done["link_character_current_location"].rows_removed == 2
    left = vault_load.stored_tables(store)
    assert vault_load.table_counts(left) == {t: r.row_count for t, r in done.items()}
    assert all(df.where(F.col("load_timestamp") > FIRST).count() == 0 for df in left.values())
    assert {r.rows_removed for r in roll_back(left, store, FIRST).collect()} == {0}


def test_rollback_refuses_to_leave_rows_without_their_hub(spark, loaded_twice):
    stored = vault_load.stored_tables(loaded_twice.vault)
    stored["hub_species"] = stored["hub_species"].withColumn("load_timestamp", F.lit(SECOND).cast("timestamp_ntz"))
    target = TableStore(spark, work_dir(spark, "refused"))
    with pytest.raises(IntegrityError, match="link_character_species.species_hash_key -> hub_species: 6"):
        roll_back(stored, target, FIRST)
    assert not target.exists("hub_character")


def test_hash_audit_finds_damaged_rows_and_missing_hubs(spark, loaded_twice):
    stored = vault_load.stored_tables(loaded_twice.vault)
    clean = verify_vault_hashes(stored).collect()
    assert len(clean) == 8 and not any(r.mismatches or r.unresolved for r in clean)
    stored["satellite_character_details"] = stored["satellite_character_details"].withColumn("gender", F.lit("changed"))
    stored["hub_location"] = stored["hub_location"].where("location_business_key <> 'Terra'")
    stored["hub_species"] = stored["hub_species"].limit(0)
    found = {r.table_name: r for r in verify_vault_hashes(stored).collect()}
    assert found["satellite_character_details"].mismatches == found["satellite_character_details"].rows_checked == 7
    origins = stored["link_character_origin"].count()
    assert found["link_character_origin"].unresolved == 4 and found["link_character_origin"].rows_checked == origins - 4
    assert (found["hub_species"].rows_checked, found["link_character_species"].rows_checked) == (0, 0)


def test_dimension_has_a_period_for_each_change(spark, loaded_twice):
    vault = vault_load.stored_tables(loaded_twice.vault)
    rows = sorted(map(tuple, character_dimension(vault).where("character_id IN (1, 7)").collect()))
    ada = ("Ada", "Alive", "Female", "", "Human", "Terra")
    assert rows == [(1, FIRST, SECOND, *ada, "Terra"), (1, SECOND, None, *ada, "Mars"), (7, SECOND, None, "Hal", "Alive", "Female", "", "Human", "Terra", "Luna")]
    # Without hub rows the names are unknown; without any version or link there is no row.
    vault |= {"hub_location": vault["hub_location"].limit(0), "satellite_character_details": vault["satellite_character_details"].limit(0)}
    assert {tuple(r)[3:] for r in character_dimension(vault).where("character_id = 1").collect()} == {(None,) * 4 + ("Human", None, None)}
    links = {t: vault[t].limit(0) for t in vault if t.startswith("link_")}
    assert character_dimension(vault | links).count() == 0


def test_episodes_are_linked_once_whatever_their_spelling(spark):
    rows = [(1, "e/1, E/1 ,,e/2"), (1, "e/1"), (2, None), (3, " , "), (None, "E/3,e/1")]
    stg = edge_staging(spark).limit(0).select("id", "episode").unionByName(spark.createDataFrame(rows, "id long, episode string"))
    store = TableStore(spark, work_dir(spark, "episodes"))
    for load_ts in (FIRST, SECOND):
        source_vault.load_rows(source_vault.episode_rows(stg), store, load_ts, "made up")
        assert sorted(map(tuple, store.read("link_character_episode").collect())) == sorted(
            (md5("character_episode", 1, e), md5("character", 1), md5("episode", e), FIRST, "made up") for e in ("e/1", "e/2"))
        assert {(r.episode_hash_key, r.episode_business_key) for r in store.read("hub_episode").collect()} == {
            (md5("episode", "e/1"), "E/1"), (md5("episode", "e/2"), "e/2"), (md5("episode", "e/3"), "E/3")}


def order_tables(spark, orders, customers=((1, "Ann", 5, "TOYS"), (2, "Bob", None, None)), nations=((5, "Oz"),)):
    return {"orders": spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double"),
            "customer": spark.createDataFrame(customers, "c_custkey long, c_name string, c_nationkey int, c_mktsegment string"),
            "nation": spark.createDataFrame(nations, "n_nationkey int, n_name string")}


def test_orders_are_read_back_from_their_vault(spark):
    store = TableStore(spark, work_dir(spark, "orders"))
    load = lambda tables, ts: source_vault.load_rows(source_vault.entity_rows(tables, source_vault.ORDERS), store, ts, "made up")
    orders = [(10, 1, "O", 1.5), (11, 2, None, None), (12, None, "F", 2.0), (13, 9, "F", 0.1)]
    spec = load(order_tables(spark, orders), FIRST)
    assert len(spec.tables) == 8 and len(spec.foreign_keys) == 7
    expected = {(10, md5("order", 10), md5("customer", 1), md5("nation", 5), "O", 1.5, "Ann", "TOYS", "Oz"),
                (11, md5("order", 11), md5("customer", 2), None, None, None, "Bob", None, None),
                (12, md5("order", 12), None, None, "F", 2.0, None, None, None),
                (13, md5("order", 13), md5("customer", 9), None, "F", 0.1, None, None, None)}
    assert set(map(tuple, source_vault.readable_orders(store).collect())) == expected
    counts = {t: store.read(t).count() for t in spec.tables}
    load(order_tables(spark, orders), SECOND)
    assert {t: store.read(t).count() for t in spec.tables} == counts
    # A changed order has a new version and a new link, and is still one row.
    load(order_tables(spark, [(10, 2, "F", 1.5)]), SECOND)
    assert [tuple(r)[4:7] for r in source_vault.readable_orders(store).where("order_key = 10").collect()] == [("F", 1.5, "Bob")]
    with pytest.raises(IntegrityError, match="satellite_order_details"):
        load(order_tables(spark, [(20, 1, "F", 1.0), (20, 1, "O", 1.0)]), SECOND)


def test_blocking_records_stay_out_and_the_rest_is_loaded_once(spark):
    records = [record_json(r) for r in EDGE_ROWS]
    clash = dict(records[0], name="Other")
    far = dict(records[1], id=2 ** 40)
    pages = spark.createDataFrame([(1, "f", 1, "f", FIRST, page_body([*records, clash, records[2], far])), (2, "f", 2, "f2", FIRST, "not a page")], schemas.API_PAGES)
    wh = Warehouse.at(spark, work_dir(spark, "quarantined"))
    done = {r["item"]: r.row_count for r in load_pages_with_quarantine(pages, wh, FIRST, "made up").collect()}
    assert len(done) == 13
    assert {k: done[k] for k in ("repeated_row", "duplicate_id", "location_case_variant", "too_long", "id_out_of_range")} == {
        "repeated_row": 1, "duplicate_id": 2, "location_case_variant": 0, "too_long": 0, "id_out_of_range": 1}
    assert done["hub_character"] == done["satellite_character_details"] == 6
    assert wh.quarantine.read("api_pages").count() == 1 and wh.quarantine.read("staged_characters").count() == 4
    again = {r["item"]: r.row_count for r in load_pages_with_quarantine(pages, wh, SECOND, "made up").collect()}
    assert not any(again[t] for t in schemas.VAULT_TABLES)
