"""The vault's history as one dimension table: what was known of each character, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.operators.relational import union_all

CHARACTER = "character_hash_key"
#: Link table, the hub it leads to, and the dimension's column for that hub's business key.
PLACES = (("link_character_species", "species", "species"), ("link_character_origin", "location", "origin_location"),
          ("link_character_current_location", "location", "current_location"))


def _changes(vault: dict[str, DataFrame]) -> DataFrame:
    """(character_hash_key, valid_from, subject, value): every version and link with the time it was stored.

    ``value`` holds the link's hash key, so that of equal times the smallest counts, and what became known.
    """
    details = ("character_name", "status", "gender", "type")
    value = lambda link, **known: F.struct(link.alias("link"), *[
        known.get(c, F.lit(None)).cast("string").alias(c) for c in (*details, "key")])
    versions = vault["satellite_character_details"].select(
        CHARACTER, F.col("load_timestamp").alias("valid_from"), F.lit("version").alias("subject"),
        value(F.lit(""), **{c: F.col(c) for c in details}).alias("value"))
    links = union_all(*[vault[link].select(CHARACTER, F.col("load_timestamp").alias("valid_from"), F.lit(column).alias("subject"),
                                           F.col(f"{link.removeprefix('link_')}_hash_key").alias("link"), F.lit(hub).alias("hub"),
                                           F.col(f"{hub}_hash_key").alias("hub_hash_key")) for link, hub, column in PLACES])
    hubs = union_all(*[vault[f"hub_{hub}"].select(F.lit(hub).alias("hub"), F.col(f"{hub}_hash_key").alias("hub_hash_key"),
                                                  F.col(f"{hub}_business_key").alias("key")) for hub in ("location", "species")])
    named = links.join(hubs, ["hub", "hub_hash_key"], "left")
    return union_all(versions, named.select(CHARACTER, "valid_from", "subject", value(F.col("link"), key=F.col("key")).alias("value")))


def character_dimension(vault: dict[str, DataFrame]) -> DataFrame:
    """One row per hub character and period, a period starting whenever a version or link was stored.

    Each value is the latest known at the period's start. The last period has no end.
    """
    subjects = ["version", *[column for _, _, column in PLACES]]
    periods = _changes(vault).groupBy(CHARACTER, "valid_from").agg(*[
        F.min(F.when(F.col("subject") == s, F.col("value"))).alias(s) for s in subjects])
    life = Window.partitionBy(CHARACTER).orderBy("valid_from")
    latest = lambda s: F.last(s, ignorenulls=True).over(life.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(s)
    known = periods.select(CHARACTER, "valid_from", F.lead("valid_from").over(life).alias("valid_to"), *[latest(s) for s in subjects])
    hub = vault["hub_character"].select(CHARACTER, F.col("character_business_key").alias("character_id"))
    return known.join(hub, CHARACTER).select(
        "character_id", "valid_from", "valid_to", "version.character_name", "version.status", "version.gender", "version.type",
        *[F.col(f"{column}.key").alias(column) for _, _, column in PLACES])
