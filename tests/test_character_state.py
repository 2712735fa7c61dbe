"""States from load to load: what satellites and links alone can't show. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, edge_staging, replace
from vaultwright.functions.keys import character_hash_key, compact_key, key_text
from vaultwright.operators.character_state import current_characters, states_from_history
from vaultwright.plans import vault_load
from vaultwright.plans.ingest import EmptyExtractError
from vaultwright.plans.state_load import STATE_TABLE, load_states
from vaultwright.session import work_dir
from vaultwright.sources.tables import Warehouse

MONTHS = [dt.datetime(2024, month, 1) for month in range(1, 6)]


def changes_by_id(spark, changes) -> dict[int, str]:
    ids = spark.range(1, 10).select("id", character_hash_key("id").alias("character_hash_key"))
    return {r.id: r.change for r in changes.join(ids, "character_hash_key").collect()}


def load(spark, wh, rows, load_ts) -> dict[int, str]:
    stg = edge_staging(spark, rows)
    vault_load.incremental_load(stg, wh, load_ts, "made up")
    return changes_by_id(spark, load_states(stg, vault_load.stored_tables(wh.vault), wh.vault, load_ts, "made up"))


def places_now(wh) -> dict[int, str]:
    found = current_characters(vault_load.stored_tables(wh.vault), wh.vault.read(STATE_TABLE))
    return {r.character_id: r.current_location for r in found.collect()}


def test_returns_and_absences_are_recorded(spark):
    wh = Warehouse.at(spark, work_dir(spark, "states"))
    away = replace(EDGE_ROWS, 1, location_name="Mars")
    assert load(spark, wh, EDGE_ROWS, MONTHS[0]) == dict.fromkeys(range(1, 8), "new")
    assert load(spark, wh, away, MONTHS[1]) == {1: "changed"}
    # Character 1 goes back to Terra, which adds nothing to the vault's links; 7 is no longer listed.
    assert load(spark, wh, [r for r in EDGE_ROWS if r[0] != 7], MONTHS[2]) == {1: "changed", 7: "gone"}
    assert places_now(wh) == {1: "Terra", 2: "Luna", 3: "Luna", 4: "unknown", 5: "unknown", 6: "unknown"}
    assert load(spark, wh, EDGE_ROWS, MONTHS[3]) == {7: "back"}
    assert load(spark, wh, EDGE_ROWS, MONTHS[3]) == load(spark, wh, EDGE_ROWS, MONTHS[4]) == {}
    assert places_now(wh)[7] == "Luna"
    assert wh.vault.read(STATE_TABLE).count() == 7 + 1 + 2 + 1


def test_first_states_come_from_earlier_loads(spark):
    wh = Warehouse.at(spark, work_dir(spark, "states"))
    for rows, month in ((EDGE_ROWS, MONTHS[0]), (replace(EDGE_ROWS, 1, location_name="Mars"), MONTHS[1])):
        vault_load.incremental_load(edge_staging(spark, rows), wh, month, "made up")
    assert load(spark, wh, EDGE_ROWS, MONTHS[2]) == {1: "changed"}
    ada = wh.vault.read(STATE_TABLE).join(spark.range(1, 2).select(character_hash_key("id").alias("character_hash_key")), "character_hash_key")
    states = ada.orderBy("load_timestamp").collect()
    assert [s.load_timestamp for s in states] == MONTHS[:3]
    assert len({s.hashdiff for s in states}) == 1 and states[0].current_location_hash_key == states[2].current_location_hash_key
    assert states[1].current_location_hash_key != states[0].current_location_hash_key


def test_refuses_empty_snapshots_and_earlier_load_times(spark):
    wh = Warehouse.at(spark, work_dir(spark, "states"))
    load(spark, wh, EDGE_ROWS, MONTHS[1])
    vault = vault_load.stored_tables(wh.vault)
    with pytest.raises(EmptyExtractError):
        load_states(edge_staging(spark).where(F.col("id").isNull()), vault, wh.vault, MONTHS[2])
    with pytest.raises(ValueError, match="already recorded"):
        load_states(edge_staging(spark, replace(EDGE_ROWS, 2, status="Alive")), vault, wh.vault, MONTHS[0])
    assert wh.vault.read(STATE_TABLE).count() == 7


def test_an_id_with_several_rows_has_one_state(spark):
    wh = Warehouse.at(spark, work_dir(spark, "states"))
    rows = [EDGE_ROWS[0], EDGE_ROWS[0], replace(EDGE_ROWS, 1, location_name="Mars")[0]]
    empty = vault_load.stored_tables(wh.vault)
    for month, expected in ((MONTHS[0], {1: "new"}), (MONTHS[1], {})):
        assert changes_by_id(spark, load_states(edge_staging(spark, rows), empty, wh.vault, month)) == expected


def test_history_is_shuffled_once(spark):
    plan = states_from_history(vault_load.empty_tables(spark) | {
        t: spark.range(9).selectExpr("md5(string(id)) character_hash_key", "timestamp_ntz'2024-01-01' load_timestamp", "'made up' record_source",
                                     "md5('x') hashdiff", "md5('y') location_hash_key", "md5('z') species_hash_key")
        for t in ("satellite_character_details", "link_character_origin", "link_character_current_location", "link_character_species")})
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert plan.where("hashdiff = md5('x') AND current_location_hash_key = md5('y') AND species_hash_key = md5('z')").count() == 9


def test_compact_keys_can_be_read_back(spark):
    keys = [None, "", "no hash", "not a hash key: x", "0123456789abcdef" * 2, "0123456789ABCDEF" * 2]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(key_text(compact_key("k"))).collect()] == keys
