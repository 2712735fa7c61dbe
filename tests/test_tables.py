"""Replacing stored tables, publishing them by name, and setting records aside."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_staging
from vaultwright import schemas
from vaultwright.operators.loadable import with_reasons
from vaultwright.plans.publish import publish_named_tables
from vaultwright.plans.vault_load import empty_tables
from vaultwright.session import work_dir
from vaultwright.sources import tables
from vaultwright.sources.tables import TableStore, Warehouse


@pytest.mark.parametrize("store, name", [("staging", "staged_characters"), ("marts", "top_locations"), ("vault", "hub_species")])
def test_failed_write_keeps_the_stored_rows(spark, store, name):
    stored = getattr(Warehouse.at(spark, work_dir(spark, "replace")), store)
    stored.overwrite(spark.range(3), name)
    with pytest.raises(Exception, match="made to fail"):
        stored.overwrite(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), name)
    assert stored.read(name).count() == 3
    stored.overwrite(spark.range(5).withColumn("more", F.lit(1)), name)
    assert stored.read(name).columns == ["id", "more"] and stored.read(name).count() == 5


def test_published_tables_answer_by_name_and_are_replaced(spark):
    stg = edge_staging(spark)
    first = {r.table_name: r.row_count for r in publish_named_tables(stg, empty_tables(spark)).collect()}
    assert len(first) == 15 and first["stg.characters"] == stg.count() and first["dv.hub_species"] == 0
    assert spark.sql("SELECT * FROM pres.top_locations").count() == first["pres.top_locations"]
    publish_named_tables(stg.limit(1), empty_tables(spark)).collect()
    assert spark.sql("SELECT count(*) AS n FROM stg.characters").first().n == 1
    for namespace in ("stg", "pres", "dv"):
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def test_failed_replacement_puts_every_table_back(spark, monkeypatch):
    store = TableStore(spark, work_dir(spark, "together"))
    store.overwrite_all({"a": spark.range(1), "b": spark.range(2)})
    real = tables.move

    def failing(session, source, target):
        if "_fresh/b" in source:
            raise OSError("made to fail")
        real(session, source, target)

    monkeypatch.setattr(tables, "move", failing)
    with pytest.raises(OSError):
        store.overwrite_all({"a": spark.range(5), "b": spark.range(5)})
    assert store.read("a").count() == 1 and store.read("b").count() == 2


def staged(spark, *rows):
    """Staging rows from dictionaries; unnamed columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STAGING_COLUMNS) for r in rows], schemas.STAGING)


def person(id_, name="N", origin="Terra", location="Luna", **more):
    return {"id": id_, "name": name, "origin_name": origin, "location_name": location, **more}


def test_records_that_break_a_constraint_are_set_aside_with_every_reason(spark):
    rows = [person(1), person(2, created="1"), person(2, created="2"), person(2, created="2"), person(2 ** 40, name="x" * 256), person(3), person(3),
            person(3), person(4, origin="TERRA"), person(5, location=" luna ", created="x" * 101), person(None, name="x" * 256), person(None),
            person(None), person(6, species="y" * 256), person(7, origin_url="u" * 501)]
    found = with_reasons(staged(spark, *rows))
    assert found.count() == len(rows)
    got = sorted((r.id or 0, r.created and r.created[0], *r.reasons) for r in found.collect() if r.reasons)
    assert got == sorted([(2, "1", "duplicate_id"), (2, "2", "duplicate_id"), (2, "2", "repeated_row"), (3, None, "repeated_row"), (3, None, "repeated_row"),
                          (4, None, "location_case_variant"), (5, "x", "location_case_variant", "too_long"), (6, None, "too_long"), (7, None, "too_long"),
                          (2 ** 40, None, "too_long", "id_out_of_range")], key=lambda r: (r[0], r[1] or "", r[2:]))


def test_of_equally_frequent_spellings_the_smaller_stays(spark):
    found = with_reasons(staged(spark, person(1, "A", "Ceres", "Ceres"), person(2, "B", "ceres", "ceres")))
    assert {r.id: r.reasons for r in found.collect()} == {1: [], 2: ["location_case_variant"]}


def test_continued_table_reads_both_and_writes_only_its_own(spark):
    base, own = (work_dir(spark, name) for name in ("base", "own"))
    TableStore(spark, base).append(spark.range(3), "t")
    store = TableStore(spark, own, base)
    store.append(spark.range(3, 5), "t")
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    assert TableStore(spark, base).read("t").count() == 3
    with pytest.raises(ValueError):
        store.overwrite(spark.range(1), "t")
