"""Runnable jobs over a delivered warehouse snapshot.

Each function takes a session and the folder holding the delivered tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that store
results write into a fresh run folder under the shared checkpoint root,
never into the delivered folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright import schemas
from vaultwright.operators import approx, character_state, checks, dimension, graph, hash_audit, marts, profiling, vault, vault_reads
from vaultwright.plans import ingest, marts_refresh, publish, quarantined_load, refresh, rollback, source_vault, state_load, vault_load
from vaultwright.session import work_dir
from vaultwright.sources import landed_pages
from vaultwright.sources.tables import Warehouse

# ---------------------------------------------------------------- inputs


def snapshot(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.flat(spark, root)


def staging(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).staging.read("staged_characters", schemas.STAGING)


def pages(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).staging.read("api_pages", schemas.API_PAGES)


def vault_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return vault_load.stored_tables(snapshot(spark, root).vault)


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse for one run under the shared checkpoint root."""
    wh = Warehouse.at(spark, work_dir(spark, label))
    wh.create_namespaces()
    return wh


def continued_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A run warehouse whose vault reads the delivered rows in place and takes appends of its own."""
    return run_warehouse(spark, label).continuing(root)


# ---------------------------------------------------------------- marts


def _stored_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = run_warehouse(spark, name)
    return wh.marts.materialize(marts.MART_BUILDERS[name](staging(spark, root)), name)


def character_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "character_distribution")


def location_population(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "location_population")


def species_survival(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "species_survival")


def character_migration(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "character_migration")


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ranks the population computed once (kept for the two rank joins), then stores the mart."""
    from pyspark import StorageLevel

    wh = run_warehouse(spark, "top_locations")
    population = marts.location_population(staging(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return wh.marts.materialize(marts.top_locations(None, population), "top_locations")
    finally:
        population.unpersist()


def data_quality(spark: SparkSession, root: str) -> DataFrame:
    return _stored_mart(spark, root, "data_quality")


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    return marts_refresh.refresh_marts(staging(spark, root), run_warehouse(spark, "marts"))


def mart_consistency_checks(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_consistency_checks(staging(spark, root))


def status_by_location(spark: SparkSession, root: str) -> DataFrame:
    return marts.status_by_location(staging(spark, root))


def migration_flows(spark: SparkSession, root: str) -> DataFrame:
    return marts.migration_flows(staging(spark, root))


# ---------------------------------------------------------------- staging profiles


def location_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return profiling.location_name_variants(staging(spark, root))


def species_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return profiling.species_name_variants(staging(spark, root))


def location_url_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.location_url_conflicts(staging(spark, root))


def episode_cast_size(spark: SparkSession, root: str) -> DataFrame:
    return profiling.episode_cast_size(staging(spark, root))


def duplicate_character_records(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_character_records(staging(spark, root))


def location_population_normalised(spark: SparkSession, root: str) -> DataFrame:
    return profiling.location_population_normalised(staging(spark, root))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_completeness(staging(spark, root))


def staging_load_blockers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.staging_load_blockers(staging(spark, root))


def staging_hash_keys(spark: SparkSession, root: str) -> DataFrame:
    return vault.staging_hash_keys(staging(spark, root))


def location_migration_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.location_migration_components(staging(spark, root))


# ---------------------------------------------------------------- estimates


def approx_distinct_characters(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_characters(staging(spark, root), vault_tables(spark, root)["hub_character"])


def approx_distinct_characters_per_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_characters_per_location(staging(spark, root))


def approx_top_current_locations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx.approx_top_current_locations(staging(spark, root), k)


def approx_episode_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_episode_count_quantiles(staging(spark, root))


# ---------------------------------------------------------------- landed pages


def page_validation(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landing; unusable ones are written to the quarantine area."""
    wh = run_warehouse(spark, "quarantine")
    report = wh.quarantine.materialize(landed_pages.validate_pages(pages(spark, root)), "page_validation")
    wh.quarantine.materialize(landed_pages.quarantine_rows(report), "api_pages")
    return report.select("page_id", "status", "record_count", "chosen", "next_url")


def duplicate_page_landings(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.duplicate_page_landings(pages(spark, root))


def page_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.page_feed_summary(pages(spark, root))


def page_chain_order(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.page_chain_order(pages(spark, root))


def unnest_page_records(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.unnest_page_records(pages(spark, root))


def flatten_characters(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.flatten_elements(landed_pages.usable_elements(pages(spark, root)))


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.malformed_records(pages(spark, root))


def records_on_several_pages(spark: SparkSession, root: str) -> DataFrame:
    return landed_pages.records_on_several_pages(pages(spark, root))


def ingest_pages_to_staging(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_pages_to_staging(pages(spark, root), run_warehouse(spark, "ingest"))


# ---------------------------------------------------------------- vault loads (deltas)


def _delta(spark: SparkSession, root: str, table: str, load_ts=None,
           record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    load_ts = load_ts or vault_load.current_load_ts()
    stored = snapshot(spark, root).vault.read(table, schemas.VAULT[table])
    return vault.DELTA_BUILDERS[table](staging(spark, root), stored, load_ts, record_source)


def load_hub_character(spark: SparkSession, root: str, load_ts=None,
                       record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "hub_character", load_ts, record_source)


def load_hub_location(spark: SparkSession, root: str, load_ts=None,
                      record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "hub_location", load_ts, record_source)


def load_hub_species(spark: SparkSession, root: str, load_ts=None,
                     record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "hub_species", load_ts, record_source)


def load_satellite_character_details(spark: SparkSession, root: str, load_ts=None,
                                     record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "satellite_character_details", load_ts, record_source)


def load_satellite_location_details(spark: SparkSession, root: str, load_ts=None,
                                    record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "satellite_location_details", load_ts, record_source)


def load_link_character_origin(spark: SparkSession, root: str, load_ts=None,
                               record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "link_character_origin", load_ts, record_source)


def load_link_character_current_location(spark: SparkSession, root: str, load_ts=None,
                                         record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "link_character_current_location", load_ts, record_source)


def load_link_character_species(spark: SparkSession, root: str, load_ts=None,
                                record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    return _delta(spark, root, "link_character_species", load_ts, record_source)


# ---------------------------------------------------------------- vault loads (writing)


def vault_full_reload(spark: SparkSession, root: str, load_ts=None,
                      record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    result = vault_load.full_reload(staging(spark, root), run_warehouse(spark, "vault"), load_ts, record_source)
    return vault_load.result_frame(spark, result, with_added=False)


def vault_incremental_load(spark: SparkSession, root: str, load_ts=None,
                           record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    wh = continued_warehouse(spark, root, "vault")
    result = vault_load.incremental_load(staging(spark, root), wh, load_ts, record_source)
    return vault_load.result_frame(spark, result)


def vault_load_restart(spark: SparkSession, root: str, load_ts=None,
                       record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    wh = continued_warehouse(spark, root, "vault")
    result = vault_load.resume_load(staging(spark, root), wh, load_ts, record_source)
    return vault_load.result_frame(spark, result, with_added=False)


def end_to_end_refresh(spark: SparkSession, root: str, load_ts=None,
                       record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Runs the refresh; a vault check failure is logged and reported as 'unchanged' rows."""
    wh = continued_warehouse(spark, root, "refresh")
    return refresh.end_to_end_refresh(pages(spark, root), wh, load_ts, record_source).report


def load_pages_with_quarantine(spark: SparkSession, root: str, load_ts=None,
                               record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Loads landed pages into a vault that continues the delivered one, without the records that would block it."""
    wh = continued_warehouse(spark, root, "quarantined-load")
    return quarantined_load.load_pages_with_quarantine(pages(spark, root), wh, load_ts, record_source)


def load_vault_episodes(spark: SparkSession, root: str, load_ts=None,
                        record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Stores an episode hub and the characters' links to it; returns the links."""
    store = run_warehouse(spark, "episodes").vault
    source_vault.load_rows(source_vault.episode_rows(staging(spark, root)), store, load_ts, record_source)
    return store.read("link_character_episode")


def load_character_states(spark: SparkSession, root: str, load_ts=None,
                          record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Records which characters staging shows as new, changed, gone or back; returns them."""
    store = run_warehouse(spark, "states").vault
    return state_load.load_states(staging(spark, root), vault_tables(spark, root), store, load_ts, record_source)


def current_characters(spark: SparkSession, root: str, load_ts=None,
                       record_source: str = vault_load.DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Loads staging and its states into the vault, and reads back the characters as the source has them now."""
    wh, load_ts = continued_warehouse(spark, root, "current"), load_ts or vault_load.current_load_ts()
    vault_load.incremental_load(staging(spark, root), wh, load_ts, record_source)
    vault = vault_load.stored_tables(wh.vault)
    state_load.load_states(staging(spark, root), vault, wh.vault, load_ts, record_source)
    return character_state.current_characters(vault, wh.vault.read(state_load.STATE_TABLE))


def load_order_vault(spark: SparkSession, root: str, load_ts=None, record_source: str = "order_tables") -> DataFrame:
    """Stores a vault of orders, customers and nations and reads the orders back from it."""
    store, source = run_warehouse(spark, "orders").vault, snapshot(spark, root).staging
    rows = source_vault.entity_rows({e.table: source.read(e.table) for e in source_vault.ORDERS}, source_vault.ORDERS)
    source_vault.load_rows(rows, store, load_ts, record_source)
    return source_vault.readable_orders(store)


def vault_rollback(spark: SparkSession, root: str, keep_until="2024-06-01 02:00:00") -> DataFrame:
    """The vault without the loads after ``keep_until``, stored in a warehouse of its own."""
    return rollback.roll_back(vault_tables(spark, root), run_warehouse(spark, "rollback").vault, keep_until)


def publish_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """Staging, marts and vault as tables that SQL reaches by name."""
    return publish.publish_named_tables(staging(spark, root), vault_tables(spark, root))


# ---------------------------------------------------------------- vault reads and checks


def vault_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.vault_row_counts(vault_tables(spark, root))


def reconstruct_characters(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return vault_reads.reconstruct_characters(vault_tables(spark, root), limit)


def reconstruct_characters_all(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.reconstruct_characters_all(vault_tables(spark, root))


def latest_character_details(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.latest_character_details(vault_tables(spark, root))


def characters_as_of(spark: SparkSession, root: str, as_of="2024-07-01 00:00:00") -> DataFrame:
    return vault_reads.characters_as_of(vault_tables(spark, root), as_of)


def character_version_history(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.character_version_history(vault_tables(spark, root))


def character_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.character_status_transitions(vault_tables(spark, root))


def characters_with_several_locations(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.characters_with_several_locations(vault_tables(spark, root))


def incomplete_characters(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.incomplete_characters(vault_tables(spark, root))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.load_history(vault_tables(spark, root))


def location_details_latest(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.location_details_latest(vault_tables(spark, root))


def vault_species_population(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.vault_species_population(vault_tables(spark, root))


def staging_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return vault_reads.staging_snapshot_diff(staging(spark, root), vault_tables(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique_keys(vault_tables(spark, root))


def check_required_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_required_values(vault_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(vault_tables(spark, root))


def check_max_lengths(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_max_lengths(vault_tables(spark, root))


def verify_vault_hashes(spark: SparkSession, root: str) -> DataFrame:
    return hash_audit.verify_vault_hashes(vault_tables(spark, root))


def build_character_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Stores the dimension among the marts, replacing the earlier one."""
    wh = run_warehouse(spark, "dimension")
    return wh.marts.materialize(dimension.character_dimension(vault_tables(spark, root)), "character_dimension")
