"""Data Vault load deltas: the rows each load appends, never the append itself.

Every load takes staging, the stored target table, a load timestamp (one
value for the whole batch) and a record source, and returns rows in the
target's schema. Three generic patterns cover the eight tables:

* hubs: one row per new hash key (``ON CONFLICT DO NOTHING``); among
  candidates sharing a hash the smallest business key wins;
* satellites: rows whose (hash key, hashdiff) was never stored at any time;
* links: one row per new link hash key.

Rows meet the stored table by their hash keys, but carry only the short business
keys these are made from: hashes don't compress, so they would be most of
what a load shuffles. The new rows alone get their hash columns, at the end.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.functions.keys import (
    blank_to_null, character_hash_key, compact_key, fold_key, hashdiff, hub_hash_key, link_hash_key, normalize_key,
)
from vaultwright.operators.relational import explode_roles, sized_side
from vaultwright.sources.tables import conform

CHARACTER_ATTRIBUTES = ("name", "status", "gender", "type", "image", "url", "created", "episode")


class DuplicateKeyError(RuntimeError):
    """Rows to append would break a primary key."""


def timestamp_literal(ts: datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the Python process's zone."""
    text = ts if isinstance(ts, str) else ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def with_audit(df: DataFrame, load_ts, record_source: str) -> DataFrame:
    return (df.withColumn("load_timestamp", timestamp_literal(load_ts))
              .withColumn("record_source", F.lit(record_source).cast("string")))


def guard_unique(df: DataFrame, keys: list[str], message: str) -> DataFrame:
    """Make evaluation fail when two rows share ``keys``; otherwise rows pass unchanged.

    The check replaces the first key column, so it can never be pruned away.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    first = keys[0]
    return df.withColumn(first, F.when(n > 1, F.raise_error(F.concat(F.lit(message + ": "), F.col(first).cast("string"))))
                         .otherwise(F.col(first)))


def insert_if_absent(candidates: DataFrame, stored: DataFrame | None, key: str, made: Column | None = None) -> DataFrame:
    """Candidates whose key is not stored yet; all of them if ``stored`` is None.

    ``made`` is the candidates' key, if they have no column of that name but what it is made from.
    """
    return _unknown(candidates, stored, {key: made})


def append_if_changed(new: DataFrame, stored: DataFrame | None, key: str, fingerprint: str = "hashdiff",
                      made: Column | None = None, made_fingerprint: Column | None = None) -> DataFrame:
    """New versions whose (key, fingerprint) pair was never stored, at any time; all if ``stored`` is None."""
    return _unknown(new, stored, {key: made, fingerprint: made_fingerprint})


def _unknown(candidates: DataFrame, stored: DataFrame | None, keys: dict[str, Column | None]) -> DataFrame:
    """Candidates that no stored row equals in all ``keys``: stored columns, each with the candidates' value for it."""
    if stored is None:
        return candidates
    known = stored.select(*[compact_key(k).alias(f"_known_{n}") for n, k in enumerate(keys)])
    same = [compact_key(k if made is None else made) == F.col(f"_known_{n}") for n, (k, made) in enumerate(keys.items())]
    return candidates.join(known, same, "left_anti")


def staging_hash_keys(stg: DataFrame) -> DataFrame:
    """Every hash key and fingerprint of each staging row, computed once.

    Location and species hashes never NULL; the character-based keys are NULL
    when the id is NULL.
    """
    id_ = F.col("id")
    origin, current, species = fold_key("origin_name"), fold_key("location_name"), fold_key("species")
    return stg.select(
        id_,
        character_hash_key(id_).alias("character_hash_key"),
        hub_hash_key("location", origin).alias("origin_location_hash_key"),
        hub_hash_key("location", current).alias("current_location_hash_key"),
        hub_hash_key("species", species).alias("species_hash_key"),
        link_hash_key("character_origin", id_, origin).alias("origin_link_hash_key"),
        link_hash_key("character_current_location", id_, current).alias("current_link_hash_key"),
        link_hash_key("character_species", id_, species).alias("species_link_hash_key"),
        F.when(id_.isNotNull(), hashdiff(*CHARACTER_ATTRIBUTES)).alias("character_hashdiff"),
    )


def smallest_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with its smallest ``value``.

    String ``min`` is a sort-based aggregate, so the (key, value) pairs are
    first deduplicated by a hash aggregate, which collapses hot keys map-side;
    only the distinct pairs reach the sort.
    """
    return df.select(key, value).distinct().groupBy(key).agg(F.min(value).alias(value))


def _hub_delta(candidates: DataFrame, stored: DataFrame, hash_col: str, key_col: str,
               load_ts, record_source: str, table: str) -> DataFrame:
    new = insert_if_absent(smallest_per_key(candidates, hash_col, key_col), stored, hash_col)
    return conform(with_audit(new, load_ts, record_source), schemas.VAULT[table])


def hub_character_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """One row per new non-NULL id; the business key is the id as a 32-bit integer."""
    ids = stg.where(F.col("id").isNotNull()).select("id")
    new = insert_if_absent(ids, stored, "character_hash_key", character_hash_key("id")).distinct().select(
        character_hash_key("id").alias("character_hash_key"), F.col("id").cast("int").alias("character_business_key"))
    return conform(with_audit(new, load_ts, record_source), schemas.VAULT["hub_character"])


def location_candidates(stg: DataFrame) -> DataFrame:
    """Normalised location names of both roles, NULL-id rows included."""
    names = explode_roles(stg, {"o": {"location_business_key": normalize_key("origin_name")},
                                "c": {"location_business_key": normalize_key("location_name")}})
    return names.select(
        hub_hash_key("location", F.lower("location_business_key")).alias("location_hash_key"),
        "location_business_key")


def hub_location_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """One row per new folded location name over both roles; smallest spelling wins."""
    return _hub_delta(location_candidates(stg), stored, "location_hash_key", "location_business_key",
                      load_ts, record_source, "hub_location")


def hub_species_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """One row per new folded species; smallest spelling wins."""
    cand = stg.select(normalize_key("species").alias("species_business_key"))
    cand = cand.select(hub_hash_key("species", F.lower("species_business_key")).alias("species_hash_key"),
                       "species_business_key")
    return _hub_delta(cand, stored, "species_hash_key", "species_business_key",
                      load_ts, record_source, "hub_species")


def satellite_character_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str,
                              guard: bool = True) -> DataFrame:
    """Versions of non-NULL ids whose fingerprint was never stored for the character.

    Two output rows for one character, even identical ones, make evaluation
    fail: the primary key (hash key, load time) would be broken. Loaders that
    run the full integrity checks before writing pass ``guard=False`` and
    report the duplicate through the unique-key check instead.
    """
    rows = stg.where(F.col("id").isNotNull()).select("id", *CHARACTER_ATTRIBUTES)
    # The change test runs on the narrow (id, fingerprint) pairs; the wide
    # attribute columns (episode lists can be long) are then picked up for the
    # new pairs only, through a broadcast when they are few. With nothing
    # stored, every row is new and needs no test.
    new, version = rows, F.unhex(hashdiff(*CHARACTER_ATTRIBUTES))
    if stored is not None:
        pairs = rows.select("id", version.alias("_version"))
        unseen = append_if_changed(pairs, stored, "character_hash_key", made=character_hash_key("id"),
                                   made_fingerprint=F.lower(F.hex("_version"))).distinct()
        new_pairs = sized_side(unseen.withColumnRenamed("id", "_id"))
        new = rows.join(new_pairs, [F.col("id") == F.col("_id"), version == F.col("_version")], "left_semi")
    new = new.select(
        character_hash_key("id").alias("character_hash_key"), hashdiff(*CHARACTER_ATTRIBUTES).alias("hashdiff"),
        F.col("name").alias("character_name"), "status", "gender", "type", "image",
        F.col("url").alias("character_url"), "created", "episode")
    if guard:
        new = guard_unique(new, ["character_hash_key"], "two new satellite_character_details versions for one key")
    return conform(with_audit(new, load_ts, record_source), schemas.VAULT["satellite_character_details"])


def location_details(stg: DataFrame) -> DataFrame:
    """Per case-sensitive normalised name over both roles: the greatest non-blank URL."""
    pairs = explode_roles(stg, {
        "o": {"location_name": normalize_key("origin_name"), "location_url": blank_to_null("origin_url")},
        "c": {"location_name": normalize_key("location_name"), "location_url": blank_to_null("location_url")},
    })
    # Deduplicate (name, url) by hashing first; only distinct pairs reach the sort-based max.
    return pairs.distinct().groupBy("location_name").agg(F.max("location_url").alias("location_url"))


def satellite_location_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str,
                             guard: bool = True) -> DataFrame:
    """Location (name, URL) versions never stored for the location's hash key.

    Names differing only in case share a hash key; two such new versions make
    evaluation fail.
    """
    grouped = location_details(stg).select(
        hub_hash_key("location", F.lower("location_name")).alias("location_hash_key"),
        hashdiff("location_name", "location_url").alias("hashdiff"),
        "location_name", "location_url")
    new = append_if_changed(grouped, stored, "location_hash_key")
    if guard:
        new = guard_unique(new, ["location_hash_key"], "two new satellite_location_details versions for one key")
    return conform(with_audit(new, load_ts, record_source), schemas.VAULT["satellite_location_details"])


def _link_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str, table: str,
                link: str, key_source: str, other_hub: str, other_col: str) -> DataFrame:
    link_col, other = schemas.VAULT[table].fields[0].name, F.col("_other")
    pairs = stg.where(F.col("id").isNotNull()).select("id", fold_key(key_source).alias("_other"))
    # Id and name determine all three hashes, so distinct pairs are one per link.
    new = insert_if_absent(pairs, stored, link_col, link_hash_key(link, "id", other)).distinct().select(
        link_hash_key(link, "id", other).alias(link_col),
        character_hash_key("id").alias("character_hash_key"),
        hub_hash_key(other_hub, other).alias(other_col))
    return conform(with_audit(new, load_ts, record_source), schemas.VAULT[table])


def link_origin_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """New (character, origin) pairs; a blank origin links to 'unknown'."""
    return _link_delta(stg, stored, load_ts, record_source, "link_character_origin",
                       "character_origin", "origin_name", "location", "location_hash_key")


def link_current_location_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """New (character, current location) pairs; earlier pairs stay stored."""
    return _link_delta(stg, stored, load_ts, record_source, "link_character_current_location",
                       "character_current_location", "location_name", "location", "location_hash_key")


def link_species_delta(stg: DataFrame, stored: DataFrame, load_ts, record_source: str) -> DataFrame:
    """New (character, species) pairs."""
    return _link_delta(stg, stored, load_ts, record_source, "link_character_species",
                       "character_species", "species", "species", "species_hash_key")


def unguarded(builder):
    """The builder without its evaluation-time duplicate guard (satellites only)."""
    def build(stg, stored, load_ts, record_source):
        return builder(stg, stored, load_ts, record_source, guard=False)
    return build


DELTA_BUILDERS = {
    "hub_character": hub_character_delta,
    "hub_location": hub_location_delta,
    "hub_species": hub_species_delta,
    "satellite_character_details": satellite_character_delta,
    "satellite_location_details": satellite_location_delta,
    "link_character_origin": link_origin_delta,
    "link_character_current_location": link_current_location_delta,
    "link_character_species": link_species_delta,
}

# For loaders that check stored plus new rows before writing.
CHECKED_DELTA_BUILDERS = dict(DELTA_BUILDERS, **{
    "satellite_character_details": unguarded(satellite_character_delta),
    "satellite_location_details": unguarded(satellite_location_delta),
})
