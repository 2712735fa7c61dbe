"""Recomputes the vault's hashes from what is stored beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.keys import character_hash_key, hashdiff, hub_hash_key, link_hash_key
from vaultwright.functions.predicates import distinct_from
from vaultwright.operators.relational import union_all

#: Stored attributes in the order of their fingerprint.
CHARACTER_DETAILS = ("character_name", "status", "gender", "type", "image", "character_url", "created", "episode")
#: Link table: name of the link in its hash, and the hub it joins to characters.
LINKS = {"link_character_origin": ("character_origin", "location"),
         "link_character_current_location": ("character_current_location", "location"),
         "link_character_species": ("character_species", "species")}


def _own_hashes() -> dict[str, tuple[str, Column]]:
    """Hub and satellite tables: the column that holds the hash, and the hash computed from the row."""
    return {
        "hub_character": ("character_hash_key", character_hash_key("character_business_key")),
        "hub_location": ("location_hash_key", hub_hash_key("location", F.lower("location_business_key"))),
        "hub_species": ("species_hash_key", hub_hash_key("species", F.lower("species_business_key"))),
        "satellite_character_details": ("hashdiff", hashdiff(*CHARACTER_DETAILS)),
        "satellite_location_details": ("hashdiff", hashdiff("location_name", "location_url")),
    }


def _links_with_keys(vault: dict[str, DataFrame]) -> DataFrame:
    """All links in one frame (table_name, stored, id, key), with the business keys of both hub rows.

    The three links meet each kind of hub once. ``id`` or ``key`` is null where the hub row is missing.
    """
    links = union_all(*[vault[t].select(
        F.lit(t).alias("table_name"), F.lit(hub).alias("hub"), F.col(f"{t.removeprefix('link_')}_hash_key").alias("stored"),
        "character_hash_key", F.col(f"{hub}_hash_key").alias("hub_hash_key")) for t, (_, hub) in LINKS.items()])
    hubs = union_all(*[vault[f"hub_{hub}"].select(
        F.lit(hub).alias("hub"), F.col(f"{hub}_hash_key").alias("hub_hash_key"), F.lower(f"{hub}_business_key").alias("key"))
        for hub in ("location", "species")])
    characters = vault["hub_character"].select("character_hash_key", F.col("character_business_key").alias("id"))
    return links.join(characters, "character_hash_key", "left").join(hubs, ["hub", "hub_hash_key"], "left")


def verify_vault_hashes(vault: dict[str, DataFrame]) -> DataFrame:
    """Per vault table: rows whose hash was computed again, those that differ, and links without a hub row."""
    def counts(df: DataFrame, computed: Column, stored: str) -> DataFrame:
        return df.select("table_name", "column_name", computed.alias("computed"), F.col(stored).alias("stored")).groupBy(
            "table_name", "column_name").agg(F.count("computed").alias("rows_checked"),
                                             F.count_if(F.col("computed").isNotNull() & distinct_from("computed", "stored")).alias("mismatches"),
                                             F.count_if(F.col("computed").isNull()).alias("unresolved"))

    own = [counts(vault[t].select("*", F.lit(t).alias("table_name"), F.lit(column).alias("column_name")), computed, column)
           .withColumn("unresolved", F.lit(0).cast("bigint")) for t, (column, computed) in _own_hashes().items()]
    link_name = F.substring("table_name", len("link_") + 1, 255)
    links = _links_with_keys(vault).withColumn("column_name", F.concat(link_name, F.lit("_hash_key")))
    computed = F.coalesce(*[F.when(F.col("table_name") == t, link_hash_key(name, "id", F.col("key"))) for t, (name, _) in LINKS.items()])
    found = union_all(*own, counts(links, computed, "stored"))
    # Tables without rows are listed as well.
    listed = [(t, column) for t, (column, _) in _own_hashes().items()] + [(t, f"{t.removeprefix('link_')}_hash_key") for t in LINKS]
    names = found.sparkSession.createDataFrame(listed, "table_name string, column_name string")
    return names.join(found, ["table_name", "column_name"], "left").na.fill(0)
