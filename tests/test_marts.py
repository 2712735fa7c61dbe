"""The six marts and their companions on the invented edge rows."""

from vaultwright.operators import marts
from tests.fixtures import edge_staging


def as_dict(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_character_distribution(spark):
    rows = marts.character_distribution(edge_staging(spark)).collect()
    assert len(rows) == 7
    counts = {(r.status, r.species, r.gender): r.cnt_characters for r in rows}
    assert counts[("Alive", "Human", "Female")] == 2
    assert sum(counts.values()) == 8


def test_species_survival(spark):
    got = {r.species: (r.alive_cnt, r.dead_cnt, r.unknown_cnt, r.total_cnt)
           for r in marts.species_survival(edge_staging(spark)).collect()}
    assert got == {"Human": (2, 1, 0, 3), "Alien": (0, 0, 1, 1), "alien": (0, 0, 0, 1),
                   "Robot": (0, 1, 0, 1), "": (0, 0, 0, 1), None: (1, 0, 0, 1)}


def test_character_migration(spark):
    rows = marts.character_migration(edge_staging(spark)).collect()
    assert len(rows) == 8
    assert {r.character_id for r in rows if r.is_moved} == {2, 3, 5, 6, 7}
    assert all(r.is_moved is not None for r in rows)


def test_data_quality_and_empty_staging(spark):
    assert tuple(marts.data_quality(edge_staging(spark)).first()) == (3, 3, 5)
    empty = edge_staging(spark).limit(0)
    assert tuple(marts.data_quality(empty).first()) == (0, 0, 0)
    for name in ("character_distribution", "location_population", "species_survival",
                 "character_migration", "top_locations"):
        assert marts.MART_BUILDERS[name](empty).count() == 0


EXPECTED_POPULATION = [
    # name, origin, current, total, origin rank, current rank
    ("Terra", 3, 1, 4, 1, 2),
    (None, 2, 0, 2, 2, 7),
    ("Mars", 1, 1, 2, 3, 2),
    ("unknown", 1, 1, 2, 3, 2),
    (" Terra ", 1, 0, 1, 3, 7),
    ("Luna", 0, 3, 3, 6, 1),
    ("", 0, 1, 1, 6, 2),
    (None, 0, 1, 1, 6, 2),
]


def test_location_population_keeps_two_null_rows(spark):
    got = sorted((r.location_name or "~", r.cnt_origin_characters, r.cnt_current_characters)
                 for r in marts.location_population(edge_staging(spark)).collect())
    want = sorted((n or "~", o, c) for n, o, c, *_ in EXPECTED_POPULATION)
    assert got == want


def test_top_locations_ranks(spark):
    got = sorted((r.location_name or "~", r.total_characters, r.top_origin_rank, r.top_current_rank)
                 for r in marts.top_locations(edge_staging(spark)).collect())
    want = sorted((n or "~", t, ro, rc) for n, _, _, t, ro, rc in EXPECTED_POPULATION)
    assert got == want


def test_mart_consistency(spark):
    r = marts.mart_consistency_checks(edge_staging(spark)).first()
    assert r.staging_rows == 8 and r.top_total_sum == 16 and r.consistent
    e = marts.mart_consistency_checks(edge_staging(spark).limit(0)).first()
    assert e.staging_rows == 0 and e.consistent


def test_status_by_location_and_flows(spark):
    stg = edge_staging(spark)
    totals = {r.location_name: r.total_cnt for r in marts.status_by_location(stg).collect()}
    assert totals["Luna"] == 3 and sum(totals.values()) == 8
    flows = marts.migration_flows(stg).collect()
    assert sum(r.characters for r in flows) == 5


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from collections import Counter

    from vaultwright.operators import profiling
    from vaultwright.plans import jobs

    stg = jobs.staging(spark, f"{data_root}/sf0.001")
    for build in (marts.top_locations, marts.species_survival, profiling.location_name_variants,
                  profiling.staging_load_blockers):
        base = Counter(tuple(r) for r in build(stg).collect())
        for n in (1, 3, 7):
            assert Counter(tuple(r) for r in build(stg.repartition(n)).collect()) == base, (build.__name__, n)
