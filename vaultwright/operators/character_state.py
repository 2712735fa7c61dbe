"""What holds of each character from load to load, by reference to the vault's versions and hub rows.

Satellites and links keep each version and each pair once. They can't tell that a character went back to an
earlier place or status, nor that the source no longer lists it. A state names the version, places and
species that hold from its load on; all four are null from the load on that no longer lists the character.

Hashes don't compress, so they are most of what these steps shuffle. They travel as 16 bytes each and are
dealt by character once: what follows on the same character stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.keys import compact_key, key_text
from vaultwright.operators.relational import sized_side, union_all
from vaultwright.operators.vault import staging_hash_keys

CHARACTER = "character_hash_key"
#: Each part of a state, and the vault table and column that hold its values.
STORED_PARTS = {"hashdiff": ("satellite_character_details", "hashdiff"),
                "origin_location_hash_key": ("link_character_origin", "location_hash_key"),
                "current_location_hash_key": ("link_character_current_location", "location_hash_key"),
                "species_hash_key": ("link_character_species", "species_hash_key")}
STATE = tuple(STORED_PARTS)
ATTRIBUTES = ("character_name", "status", "gender", "type")
CHANGES = NEW, CHANGED, GONE, BACK = "new", "changed", "gone", "back"


def states_from_history(vault: dict[str, DataFrame]) -> DataFrame:
    """(character_hash_key, load_timestamp, record_source, *STATE) after each load, as far as the vault itself tells.

    Each part is what was stored last; of several stored by one load, the smallest hash.
    """
    parts = union_all(*[vault[table].select(compact_key(CHARACTER).alias(CHARACTER), "load_timestamp", "record_source", *[
        (compact_key(column) if p == part else F.lit(None).cast("binary")).alias(p) for p in STATE]) for part, (table, column) in STORED_PARTS.items()])
    loads = parts.repartition(CHARACTER).groupBy(CHARACTER, "load_timestamp").agg(*[F.min(c).alias(c) for c in ("record_source", *STATE)])
    so_far = Window.partitionBy(CHARACTER).orderBy("load_timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = loads.select(CHARACTER, "load_timestamp", "record_source", *[F.last(p, ignorenulls=True).over(so_far).alias(p) for p in STATE])
    return states.withColumns({c: key_text(c) for c in (CHARACTER, *STATE)})


def _compact(states: DataFrame, *more: str) -> DataFrame:
    return states.select(*[compact_key(c).alias(c) for c in (CHARACTER, *STATE)], *more)


def staged_states(stg: DataFrame) -> DataFrame:
    """(character_hash_key, *STATE) of each staged id, as compact keys; of an id's several states, the smallest."""
    keys = staging_hash_keys(stg.where("id IS NOT NULL")).withColumnRenamed("character_hashdiff", "hashdiff")
    return _compact(keys).groupBy(CHARACTER).agg(F.min(F.struct(*STATE)).alias("s")).select(CHARACTER, "s.*")


def latest_states(states: DataFrame) -> DataFrame:
    """(character_hash_key, *STATE) of each character's last load, as compact keys."""
    return _compact(states, "load_timestamp").groupBy(CHARACTER).agg(F.max(F.struct("load_timestamp", *STATE)).alias("s")).select(CHARACTER, *[f"s.{p}" for p in STATE])


def state_changes(staged: DataFrame, states: DataFrame) -> DataFrame:
    """(character_hash_key, change, *STATE): the characters whose ``staged`` state is not their latest one in ``states``.

    ``change`` is 'new', 'changed', 'gone' if the character is no longer staged, and 'back' if it is again.
    """
    last = latest_states(states).select(CHARACTER, F.struct(*STATE).alias("last"), F.coalesce(*STATE).isNotNull().alias("was_listed"))
    both = last.join(staged.select(CHARACTER, F.struct(*STATE).alias("now")), CHARACTER, "full")
    change = (F.when(F.col("last").isNull(), NEW)
              .when(F.col("now").isNull(), F.when(F.col("was_listed"), GONE))
              .when(~F.col("was_listed"), BACK)
              .when(F.col("now") != F.col("last"), CHANGED))
    changed = both.select(CHARACTER, change.alias("change"), "now.*").where("change IS NOT NULL")
    return changed.withColumns({c: key_text(c) for c in (CHARACTER, *STATE)})


def current_characters(vault: dict[str, DataFrame], states: DataFrame) -> DataFrame:
    """The characters that the source listed last, with the attributes, species and places that it gave then."""
    listed = latest_states(states).where(F.coalesce(*STATE).isNotNull())
    versions = vault["satellite_character_details"].select(
        compact_key(CHARACTER).alias(CHARACTER), compact_key("hashdiff").alias("_version"), "load_timestamp", *ATTRIBUTES)
    # A fingerprint takes null for an empty text, so it can have more than one version: the newest counts.
    version = F.when(F.col("_version") == F.col("hashdiff"), F.struct("load_timestamp", *ATTRIBUTES))
    rows = listed.join(versions, CHARACTER, "left").groupBy(CHARACTER, *STATE).agg(F.max(version).alias("v"))
    ids = vault["hub_character"].select(compact_key(CHARACTER).alias(CHARACTER), F.col("character_business_key").alias("character_id"))
    rows = rows.join(ids, CHARACTER)
    hubs = {hub: sized_side(vault[f"hub_{hub}"].select(compact_key(f"{hub}_hash_key").alias("_key"), F.col(f"{hub}_business_key").alias("_name")))
            for hub in ("species", "location")}
    for part, hub, name in (("species_hash_key", "species", "species"), ("origin_location_hash_key", "location", "origin_location"),
                            ("current_location_hash_key", "location", "current_location")):
        rows = rows.join(hubs[hub].select(F.col("_key").alias(part), F.col("_name").alias(name)), part, "left")
    return rows.select("character_id", *[f"v.{a}" for a in ATTRIBUTES], "species", "origin_location", "current_location")
