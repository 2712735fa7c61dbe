"""Vault loads, hash vectors, history and the inputs that must be refused."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, edge_staging, replace
from vaultwright import schemas
from vaultwright.functions.keys import character_hash_key, compact_key, fold_key, hashdiff, hub_hash_key, link_hash_key
from vaultwright.operators import checks, vault, vault_reads
from vaultwright.operators.checks import IntegrityError
from vaultwright.plans import vault_load
from vaultwright.session import work_dir
from vaultwright.sources.tables import Warehouse

T0 = dt.datetime(2024, 1, 1)
SOURCE = "fixture"

HASH_VECTORS = [
    ("3356c880d8ba5e3079ccae2fb627fc4a", "character|1"),
    ("eff7fa6155b37d0f54f2a80fcde685af", "location|terra"),
    ("7c748cb03198c9c3cd53586634f39d80", "location|unknown"),
    ("ad98ab747a799e82a8de8e741d7e7fd1", "species|alien"),
    ("ebe6a3a448bfe6fe4d1b4cd577fdee94", "character_origin|1|terra"),
    ("265b3eaf7eeb61ec8305434d7fdf6228", "character_current_location|2|luna"),
    ("73438ea5b1f76dbeea86ee1356e69044", "character_species|4|alien"),
]


def test_hash_vectors(spark):
    row = spark.range(1).select(
        character_hash_key(F.lit(1)).alias("a"),
        hub_hash_key("location", fold_key(F.lit(" Terra "))).alias("b"),
        hub_hash_key("location", fold_key(F.lit(""))).alias("c"),
        hub_hash_key("species", fold_key(F.lit("Alien"))).alias("d"),
        link_hash_key("character_origin", F.lit(1), fold_key(F.lit("Terra"))).alias("e"),
        link_hash_key("character_current_location", F.lit(2), fold_key(F.lit("Luna"))).alias("f"),
        link_hash_key("character_species", F.lit(4), fold_key(F.lit("alien"))).alias("g"),
        hashdiff(*[F.lit(x) for x in ("Ada", "Alive", "Female", None, "img/Ada", "c/Ada",
                                      "2020-01-01T00:00:00.000Z", "e/1,e/2")]).alias("h"),
        hashdiff(F.lit("Luna"), F.lit("u/3")).alias("i"),
        hashdiff(F.lit("unknown"), F.lit(None).cast("string")).alias("j"),
    ).first()
    assert list(row[:7]) == [h for h, _ in HASH_VECTORS]
    assert row.h == "f2bd1f1ea9d9e0e148b6c216527e6fd5"
    assert row.i == "20b6359b310d5fd7c10e7238c41ba0e4"
    assert row.j == "98b2de4cbcc6b642901948f1fffa2299"


def fresh(spark):
    return Warehouse.at(spark, work_dir(spark, "test-vault"))


def test_one_load_into_empty_vault(spark):
    wh = fresh(spark)
    res = vault_load.full_reload(edge_staging(spark), wh, T0, SOURCE)
    assert res.row_counts == {"hub_character": 7, "hub_location": 4, "hub_species": 4,
                              "satellite_character_details": 7, "satellite_location_details": 4,
                              "link_character_origin": 7, "link_character_current_location": 7,
                              "link_character_species": 7}
    hubs = vault_load.stored_tables(wh.vault)
    assert sorted(r[0] for r in hubs["hub_location"].select("location_business_key").collect()) == \
        ["Luna", "Mars", "Terra", "unknown"]
    assert sorted(r[0] for r in hubs["hub_species"].select("species_business_key").collect()) == \
        ["Alien", "Human", "Robot", "unknown"]
    assert sorted(tuple(r) for r in hubs["satellite_location_details"]
                  .select("location_name", F.coalesce("location_url", F.lit("~"))).collect()) == \
        [("Luna", "u/3"), ("Mars", "u/4"), ("Terra", "u/1"), ("unknown", "~")]
    got = [tuple(r) for r in vault_reads.reconstruct_characters(hubs).collect()]
    assert got == [
        (1, "Ada", "Alive", "Female", "Human", "Terra", "Terra"),
        (2, "Bo", "Dead", "Male", "Human", "Terra", "Luna"),
        (3, "Cy", "unknown", "unknown", "Alien", "unknown", "Luna"),
        (4, "Di", "alive", "Female", "Alien", "unknown", "unknown"),
        (5, "Ed", None, "Male", "unknown", "Terra", "unknown"),
        (6, "Flo", "Alive", "Female", "unknown", "unknown", "unknown"),
        (7, "Hal", "Alive", "Female", "Human", "Terra", "Luna"),
    ]
    assert hubs["hub_character"].where(F.col("load_timestamp") != F.lit("2024-01-01 00:00:00")
                                       .cast("timestamp_ntz")).count() == 0
    # Every check holds on a correct load.
    assert checks.violations(hubs) == []
    # Running the full reload again gives the same tables.
    again = vault_load.full_reload(edge_staging(spark), wh, T0, SOURCE)
    assert again.row_counts == res.row_counts


def test_reload_replaces_history_or_nothing(spark):
    wh = fresh(spark)
    vault_load.vault_init(wh)
    assert set(vault_load.table_counts(vault_load.stored_tables(wh.vault)).values()) == {0}
    for n, rows in enumerate([EDGE_ROWS, replace(EDGE_ROWS, 2, status="Alive")]):
        vault_load.incremental_load(edge_staging(spark, rows), wh, T0 + dt.timedelta(days=n), SOURCE)
    vault_load.vault_init(wh, reset=False)
    with pytest.raises(IntegrityError):
        vault_load.full_reload(edge_staging(spark, [*EDGE_ROWS, EDGE_ROWS[0]]), wh, T0, SOURCE)
    assert wh.vault.read("satellite_character_details").count() == 8
    assert vault_load.full_reload(edge_staging(spark), wh, T0, SOURCE).row_counts["satellite_character_details"] == 7
    stored = vault_load.stored_tables(wh.vault)
    assert {t: wh.vault.read(t).columns for t in stored} == {t: df.columns for t, df in stored.items()}


def test_three_load_history(spark):
    wh = fresh(spark)
    load2 = replace(EDGE_ROWS, 2, status="Alive", location_name="Mars", location_url="u/4")
    expected = [
        ([7, 4, 4, 7, 4, 7, 7, 7], 7),
        ([7, 4, 4, 8, 4, 7, 8, 7], 10),
        ([7, 4, 4, 8, 4, 7, 8, 7], 10),
    ]
    for n, rows in enumerate([EDGE_ROWS, load2, EDGE_ROWS]):
        res = vault_load.incremental_load(edge_staging(spark, rows), wh, T0 + dt.timedelta(days=n), SOURCE)
        counts, recon = expected[n]
        assert [res.row_counts[t] for t in schemas.VAULT_TABLES] == counts
        stored = vault_load.stored_tables(wh.vault)
        assert vault_reads.reconstruct_characters_all(stored).count() == recon
    stored = vault_load.stored_tables(wh.vault)
    # A -> B -> A stores two versions and the newest still says Alive.
    latest = {r.character_id: r.status for r in vault_reads.latest_character_details(stored).collect()}
    assert latest[2] == "Alive"
    assert vault_reads.reconstruct_characters_all(stored).where("character_id = 2").count() == 4
    # Reloading the same snapshot adds nothing.
    res = vault_load.incremental_load(edge_staging(spark, EDGE_ROWS), wh, T0 + dt.timedelta(days=9), SOURCE)
    assert sum(res.rows_added.values()) == 0


def test_new_rows_are_written_once(spark, monkeypatch):
    wh = fresh(spark)

    def rewritten(*_):
        raise AssertionError("written rows are written again")

    monkeypatch.setattr(type(wh.vault), "append", rewritten)
    for n, rows in enumerate([EDGE_ROWS, replace(EDGE_ROWS, 2, status="Alive")]):
        res = vault_load.incremental_load(edge_staging(spark, rows), wh, T0 + dt.timedelta(days=n), SOURCE)
    assert res.rows_added == dict.fromkeys(schemas.VAULT_TABLES, 0) | {"satellite_character_details": 1}
    assert wh.vault.read("satellite_character_details").count() == 8


def test_resume_after_stop_equals_one_load(spark):
    wh_a, wh_b = fresh(spark), fresh(spark)
    stg = edge_staging(spark)
    full = vault_load.incremental_load(stg, wh_a, T0, SOURCE)
    # A stopped attempt: only the hubs and one satellite were appended.
    deltas = vault_load.compute_deltas(stg, vault_load.stored_tables(wh_b.vault), T0, SOURCE)
    for t in ("hub_character", "hub_location", "hub_species", "satellite_character_details"):
        wh_b.vault.append(deltas[t], t)
    resumed = vault_load.resume_load(stg, wh_b, T0, SOURCE)
    assert resumed.row_counts == full.row_counts
    assert checks.violations(vault_load.stored_tables(wh_b.vault)) == []


@pytest.mark.parametrize("case", ["repeat_id", "case_variant_location", "long_name"])
def test_refused_loads_write_nothing(spark, case):
    wh = fresh(spark)
    rows = list(EDGE_ROWS)
    if case == "repeat_id":
        rows.append(replace([EDGE_ROWS[0]], 1, status="Dead")[0])
    elif case == "case_variant_location":
        rows.append((8, "Ike", "Alive", "Human", "", "Male", "e/1", "terra", "u/9", "Luna", "u/2"))
    else:
        rows.append((9, "x" * 256, "Alive", "Human", "", "Male", "e/1", "Terra", "u/1", "Luna", "u/2"))
    with pytest.raises(IntegrityError):
        vault_load.full_reload(edge_staging(spark, rows), wh, T0, SOURCE)
    assert not wh.vault.exists("hub_character")


def test_identical_repeated_row_still_fails_the_satellite(spark):
    rows = list(EDGE_ROWS) + [EDGE_ROWS[0]]
    stg = edge_staging(spark, rows)
    empty = spark.createDataFrame([], schemas.VAULT["satellite_character_details"])
    with pytest.raises(Exception, match="two new satellite_character_details"):
        vault.satellite_character_delta(stg, empty, T0, SOURCE).collect()
    # The hub and the links deduplicate it.
    hub = vault.hub_character_delta(stg, spark.createDataFrame([], schemas.VAULT["hub_character"]), T0, SOURCE)
    assert hub.count() == 7


def test_null_record_source_and_orphans_are_caught(spark):
    stg = edge_staging(spark)
    deltas = vault_load.compute_deltas(stg, vault_load.empty_tables(spark), T0, None)
    problems = checks.violations(deltas)
    assert any(p.startswith("not_null hub_character.record_source") for p in problems)
    good = vault_load.compute_deltas(stg, vault_load.empty_tables(spark), T0, SOURCE)
    good["hub_location"] = good["hub_location"].where("location_business_key <> 'Terra'")
    fk = {(r.child_table, r.child_column): r.orphan_rows for r in checks.check_foreign_keys(good).collect()}
    assert fk[("link_character_origin", "location_hash_key")] == 4
    assert fk[("satellite_location_details", "location_hash_key")] == 1


def test_id_beyond_32_bits_fails(spark):
    rows = list(EDGE_ROWS) + [(3_000_000_000, "Zed", "Alive", "Human", "", "Male", "e/1", "Terra", "u/1",
                               "Luna", "u/2")]
    empty = spark.createDataFrame([], schemas.VAULT["hub_character"])
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        vault.hub_character_delta(edge_staging(spark, rows), empty, T0, SOURCE).collect()


def test_trailing_spaces_are_cut_not_rejected(spark):
    df = spark.createDataFrame([("a" * 255 + "   ",), ("b" * 256,), (None,)], "v string")
    r = checks.check_max_length(df, "t", {"v": 255}).first()
    assert r.violations == 1


def test_new_only_checks_agree_with_full_checks(spark):
    from vaultwright.operators.checks import new_row_violations

    stg = edge_staging(spark)
    first = vault_load.compute_deltas(stg, vault_load.empty_tables(spark), T0, SOURCE)
    wh = fresh(spark)
    for t in schemas.VAULT_TABLES:
        wh.vault.overwrite(first[t], t)
    stored = vault_load.stored_tables(wh.vault)
    cases = {
        "clean": list(EDGE_ROWS) + [(8, "Ike", "Alive", "Human", "", "Male", "e/1", "Terra", "u/1", "Luna", "u/2")],
        "two_versions": list(EDGE_ROWS) + replace([EDGE_ROWS[0]], 1, status="Dead") + replace([EDGE_ROWS[0]], 1, status="x"),
        "long": list(EDGE_ROWS) + [(9, "y" * 300, "Alive", "Human", "", "Male", "e/1", "Terra", "u/1", "Luna", "u/2")],
    }
    for name, rows in cases.items():
        new = vault_load.compute_deltas(edge_staging(spark, rows), stored, T0 + dt.timedelta(days=1), SOURCE)
        full = checks.violations({t: stored[t].unionByName(new[t]) for t in schemas.VAULT_TABLES})
        assert bool(new_row_violations(stored, new)) == bool(full), name
    # A new row reusing a stored key at the same load time is a clash.
    clash = {t: spark.createDataFrame([], schemas.VAULT[t]) for t in schemas.VAULT_TABLES}
    clash["hub_character"] = stored["hub_character"].limit(1)
    assert any("already stored" in p for p in new_row_violations(stored, clash))
    # An orphan among new links is found.
    orphan = dict(clash, hub_character=spark.createDataFrame([], schemas.VAULT["hub_character"]))
    orphan["link_character_species"] = stored["link_character_species"].limit(1).withColumn(
        "species_hash_key", F.lit("0" * 32)).withColumn("character_species_hash_key", F.lit("1" * 32))
    assert any(p.startswith("foreign_key link_character_species.species_hash_key") for p in new_row_violations(stored, orphan))


def shuffled_columns(df, capsys) -> set[str]:
    """Names of the columns that the plan sends through exchanges."""
    capsys.readouterr()
    df.explain("formatted")
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    return {column.split("#")[0] for columns in found for column in columns.split(", ")}


def test_loads_shuffle_business_keys_instead_of_hashes(spark, capsys):
    for table in ("hub_character", "link_character_origin", "link_character_current_location", "link_character_species"):
        stored = spark.createDataFrame([], schemas.VAULT[table])
        columns = shuffled_columns(vault.DELTA_BUILDERS[table](edge_staging(spark), stored, T0, SOURCE), capsys)
        assert "id" in columns and not {c for c in columns if c.endswith("_hash_key")}, table


def test_keys_that_are_no_hash_keys_keep_their_text(spark):
    # Made up: a hash key, its upper-case spelling, and text of the same 16 bytes.
    key = b"sixteen letters!".hex()
    df = spark.createDataFrame([(key,), (key.upper(),), ("sixteen letters!",), (key + "\n",), ("",), (None,)], "k string")
    found = [r[0] for r in df.select(compact_key("k")).collect()]
    assert found[0] == b"sixteen letters!" and found[5] is None and len(set(map(bytes, found[:5]))) == 5


def test_whole_keys_are_compared_only_where_short_ones_fail(spark, capsys):
    tables = vault_load.compute_deltas(edge_staging(spark), None, T0, SOURCE)
    hub = tables["hub_character"]
    tables["hub_character"] = hub.where("character_business_key <> 2").unionByName(hub.where("character_business_key = 1"))
    unique, references = checks.check_unique_keys(tables), checks.check_foreign_keys(tables)
    assert {(r.key_columns, r.duplicate_keys, r.excess_rows) for r in unique.where("excess_rows > 0").collect()} == {
        ("character_hash_key", 1, 1), ("character_business_key", 1, 1)}
    assert {(r.child_table, r.orphan_rows) for r in references.where("orphan_rows > 0").collect()} == {
        (t, 1) for t in ("satellite_character_details", *schemas.VAULT_TABLES[5:])}
    for report in (unique, references):
        capsys.readouterr()
        report.explain()
        assert "LeftSemi" in capsys.readouterr().out
