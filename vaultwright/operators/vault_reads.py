"""Reads over the stored Data Vault: counts, reconstruction and history views.

Joins among the character's tables all key on ``character_hash_key``; each
link is first joined with its own hub (on the location or species hash) so
the fanned-out rows are shuffled only once, on the character key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.operators.relational import union_all
from vaultwright.operators.vault import timestamp_literal

CHK = "character_hash_key"
ATTRIBUTES = ("character_name", "status", "gender", "type", "image", "character_url", "created", "episode")


def vault_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored in each of the eight tables, empty tables included."""
    return union_all(*[tables[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                       for t in schemas.VAULT_TABLES])


def _named_link(link: DataFrame, hub: DataFrame, hub_key: str, name_col: str, alias: str) -> DataFrame:
    """Link rows with the linked hub's business key (NULL when the hub row is missing)."""
    names = hub.select(hub_key, F.col(name_col).alias(alias))
    return link.select(CHK, hub_key).join(names, hub_key, "left").select(CHK, alias)


def reconstruct_characters_all(t: dict[str, DataFrame]) -> DataFrame:
    """Hub characters x their versions x species, origin and current links (each or one NULL)."""
    hub = t["hub_character"].select(CHK, F.col("character_business_key").alias("character_id"))
    sat = t["satellite_character_details"].select(CHK, "character_name", "status", "gender")
    species = _named_link(t["link_character_species"], t["hub_species"], "species_hash_key",
                          "species_business_key", "species")
    origin = _named_link(t["link_character_origin"], t["hub_location"], "location_hash_key",
                         "location_business_key", "origin_location")
    current = _named_link(t["link_character_current_location"], t["hub_location"], "location_hash_key",
                          "location_business_key", "current_location")
    rows = (hub.join(sat, CHK, "inner")
            .join(species, CHK, "left").join(origin, CHK, "left").join(current, CHK, "left"))
    return rows.select("character_id", "character_name", "status", "gender", "species",
                       "origin_location", "current_location")


RECONSTRUCT_ORDER = ["character_id", "character_name", "status", "gender", "species",
                     "origin_location", "current_location"]


def reconstruct_characters(t: dict[str, DataFrame], limit: int | None = 10) -> DataFrame:
    """The first ``limit`` reconstructed rows by character id, ties broken on the other columns.

    Only the ``limit`` smallest ids that have a version can contribute, so
    those ids are picked first (a top-k over one narrow column) and the
    fan-out joins run for them alone, through a broadcast of at most
    ``limit`` keys.
    """
    order = [F.col(c).asc_nulls_last() for c in RECONSTRUCT_ORDER]
    if limit is None:
        return reconstruct_characters_all(t).orderBy(*order)
    with_version = t["hub_character"].join(t["satellite_character_details"].select(CHK), CHK, "left_semi")
    first_ids = (with_version.select(CHK, "character_business_key")
                 .orderBy(F.col("character_business_key").asc_nulls_last(), F.col(CHK)).limit(limit))
    keys = F.broadcast(first_ids.select(CHK))
    narrowed = {name: (df.join(keys, CHK, "left_semi") if CHK in df.columns else df) for name, df in t.items()}
    return reconstruct_characters_all(narrowed).orderBy(*order).limit(limit)


def _versions(t: dict[str, DataFrame]) -> DataFrame:
    hub = t["hub_character"].select(CHK, F.col("character_business_key").alias("character_id"))
    return hub.join(t["satellite_character_details"], CHK, "inner")


def latest_character_details(t: dict[str, DataFrame]) -> DataFrame:
    """Each hub character's version with the greatest load time."""
    newest = (_versions(t).groupBy(CHK, "character_id")
              .agg(F.max(F.struct("load_timestamp", *ATTRIBUTES)).alias("v")))
    return newest.select("character_id", "v.load_timestamp", *[f"v.{c}" for c in ATTRIBUTES])


def characters_as_of(t: dict[str, DataFrame], as_of: datetime | str = "2024-07-01 00:00:00") -> DataFrame:
    """Each character's version valid at ``as_of``: the latest loaded at or before it."""
    valid = _versions(t).where(F.col("load_timestamp") <= timestamp_literal(as_of))
    newest = valid.groupBy(CHK, "character_id").agg(
        F.max(F.struct("load_timestamp", "character_name", "status", "gender")).alias("v"))
    return newest.select("character_id", F.col("v.load_timestamp").alias("valid_from"),
                         "v.character_name", "v.status", "v.gender")


def character_version_history(t: dict[str, DataFrame]) -> DataFrame:
    """Every version with its number and the attributes changed since the previous one."""
    w = Window.partitionBy(CHK).orderBy("load_timestamp")
    v = _versions(t).withColumn("version_no", F.row_number().over(w).cast("int"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in ATTRIBUTES]))
    return v.select("character_id", "load_timestamp", "version_no",
                    F.when(F.col("version_no") > 1, F.array_join(changed, ",")).alias("changed_columns"))


def characters_with_several_locations(t: dict[str, DataFrame]) -> DataFrame:
    """Characters with two or more current-location links, and the linked locations."""
    names = t["hub_location"].select("location_hash_key", "location_business_key")
    links = t["link_character_current_location"].join(names, "location_hash_key", "left")
    per_char = (links.groupBy(CHK).agg(
        F.count(F.lit(1)).cast("int").alias("location_count"),
        F.min("load_timestamp").alias("first_linked_at"),
        F.max("load_timestamp").alias("last_linked_at"),
        F.sort_array(F.collect_list("location_business_key")).alias("locations"))
        .where(F.col("location_count") >= 2))
    hub = t["hub_character"].select(CHK, F.col("character_business_key").alias("character_id"))
    return hub.join(per_char, CHK, "inner").select(
        "character_id", "location_count", "first_linked_at", "last_linked_at", "locations")


INCOMPLETE_TABLES = ("satellite_character_details", "link_character_origin",
                     "link_character_current_location", "link_character_species")


def incomplete_characters(t: dict[str, DataFrame]) -> DataFrame:
    """(hub character, table) pairs where the table holds no row for the character."""
    hub = t["hub_character"].select(CHK, F.col("character_business_key").alias("character_id"),
                                    F.col("load_timestamp").alias("hub_loaded_at"))
    return union_all(*[
        hub.join(t[name].select(CHK), CHK, "left_anti")
           .select("character_id", F.lit(name).alias("missing_in"), "hub_loaded_at")
        for name in INCOMPLETE_TABLES])


def load_history(t: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct record sources per (table, load time)."""
    return union_all(*[
        t[name].groupBy("load_timestamp").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("record_source").cast("int").alias("record_sources"))
        .select(F.lit(name).alias("table_name"), "load_timestamp", "row_count", "record_sources")
        for name in schemas.VAULT_TABLES])


def location_details_latest(t: dict[str, DataFrame]) -> DataFrame:
    """Each hub location with its version count and newest stored name and URL."""
    sat = t["satellite_location_details"].groupBy("location_hash_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("load_timestamp", "location_name", "location_url")).alias("v"))
    hub = t["hub_location"].select("location_hash_key", "location_business_key")
    return hub.join(sat, "location_hash_key", "left").select(
        "location_business_key", F.coalesce("versions", F.lit(0)).cast("int").alias("versions"),
        "v.location_name", "v.location_url", "v.load_timestamp")


def vault_species_population(t: dict[str, DataFrame]) -> DataFrame:
    """Per hub species: distinct linked hub characters and link rows to hub characters."""
    links = t["link_character_species"].join(t["hub_character"].select(CHK), CHK, "left_semi")
    per_species = links.groupBy("species_hash_key").agg(
        F.count_distinct(CHK).alias("characters"), F.count(F.lit(1)).alias("links"))
    return (t["hub_species"].select("species_hash_key", "species_business_key")
            .join(per_species, "species_hash_key", "left")
            .select("species_business_key",
                    F.coalesce("characters", F.lit(0)).cast("bigint").alias("characters"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))


def staging_snapshot_diff(stg: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Each character as 'new', 'changed', 'unchanged' (staging vs stored versions) or 'absent'.

    A staging row is stored when its (hash key, hashdiff) pair is in the
    satellite at any time; an id is unchanged when all its rows are stored.
    """
    from vaultwright.operators.vault import CHARACTER_ATTRIBUTES
    from vaultwright.functions.keys import character_hash_key, hashdiff

    rows = stg.where(F.col("id").isNotNull()).select(
        "id", character_hash_key("id").alias(CHK), hashdiff(*CHARACTER_ATTRIBUTES).alias("hashdiff"))
    stored = t["satellite_character_details"].select(CHK, "hashdiff").distinct().withColumn("_stored", F.lit(True))
    per_id = (rows.join(stored, [CHK, "hashdiff"], "left")
              .groupBy(CHK, "id").agg(F.min(F.coalesce("_stored", F.lit(False))).alias("all_stored")))
    hub = t["hub_character"].select(CHK, F.col("character_business_key").alias("bk"))
    both = per_id.join(hub, CHK, "full")
    kind = (F.when(F.col("id").isNull(), F.lit("absent"))
            .when(F.col("bk").isNull(), F.lit("new"))
            .when(F.col("all_stored"), F.lit("unchanged"))
            .otherwise(F.lit("changed")))
    return both.select(F.coalesce(F.col("id"), F.col("bk").cast("bigint")).alias("character_id"),
                       kind.alias("change_kind"))


def character_status_transitions(t: dict[str, DataFrame]) -> DataFrame:
    """How often a stored version changed a character's status, per (from, to) pair.

    Consecutive versions of each hub character are compared in load-time
    order (a window per character key, so no group spans characters); pairs
    whose status differs, NULL-safe, are counted, NULL being a value.
    """
    w = Window.partitionBy(CHK).orderBy("load_timestamp")
    v = _versions(t).select(CHK, F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                            F.row_number().over(w).alias("_n"))
    changed = v.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(CHK).alias("characters"))
