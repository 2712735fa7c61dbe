"""The reporting marts, computed from the raw staging snapshot.

Marts compare staging values exactly as stored: no trimming, case folding or
removal of repeated rows. Counts and ranks are 32-bit integers (ANSI casts
fail rather than wrap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.predicates import distinct_from, is_missing
from vaultwright.operators.relational import explode_roles, rank_descending, union_all

_MISSING_PLACE = ("", "unknown")


def character_distribution(stg: DataFrame) -> DataFrame:
    """Rows per raw (status, species, gender) combination present."""
    return stg.groupBy("status", "species", "gender").agg(
        F.count(F.lit(1)).cast("int").alias("cnt_characters"))


def location_population(stg: DataFrame) -> DataFrame:
    """Origin and current counts per raw location name, side by side.

    Equivalent to a full join of the two per-role counts on ``=``: NULL names
    never match, so a NULL origin and a NULL current location give two rows.
    Both roles are read from one scan and counted in one aggregation; the NULL
    name keeps its role in the grouping key so the two NULL rows stay apart.
    """
    roles = explode_roles(stg, {"o": {"name": F.col("origin_name")}, "c": {"name": F.col("location_name")}})
    return (roles
            .groupBy(F.col("name").alias("location_name"),
                     F.when(F.col("name").isNull(), F.col("role")).alias("_null_role"))
            .agg(F.count_if(F.col("role") == "o").cast("int").alias("cnt_origin_characters"),
                 F.count_if(F.col("role") == "c").cast("int").alias("cnt_current_characters"))
            .drop("_null_role"))


def species_survival(stg: DataFrame) -> DataFrame:
    """Per raw species: exact 'Alive', 'Dead', 'unknown' statuses and the total."""
    status = F.col("status")
    return stg.groupBy("species").agg(
        F.count_if(status == "Alive").cast("int").alias("alive_cnt"),
        F.count_if(status == "Dead").cast("int").alias("dead_cnt"),
        F.count_if(status == "unknown").cast("int").alias("unknown_cnt"),
        F.count(F.lit(1)).cast("int").alias("total_cnt"))


def character_migration(stg: DataFrame) -> DataFrame:
    """Every staging row with its two raw locations and whether they differ (NULL-safe)."""
    return stg.select(
        F.col("id").cast("int").alias("character_id"),
        F.col("name").alias("character_name"),
        F.col("origin_name").alias("origin_location"),
        F.col("location_name").alias("current_location"),
        distinct_from("origin_name", "location_name").alias("is_moved"))


def top_locations(stg: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Location population ranked by each count (ties share a rank and leave gaps)."""
    pop = population if population is not None else location_population(stg)
    ranked = rank_descending(pop, "cnt_origin_characters", "top_origin_rank")
    ranked = rank_descending(ranked, "cnt_current_characters", "top_current_rank")
    return ranked.select(
        "location_name",
        (F.col("cnt_origin_characters") + F.col("cnt_current_characters")).cast("int").alias("total_characters"),
        "top_origin_rank", "top_current_rank")


def data_quality(stg: DataFrame) -> DataFrame:
    """One row: rows missing an origin, a current location ('', 'unknown' or NULL) or a type."""
    return stg.agg(
        F.count_if(is_missing("origin_name", _MISSING_PLACE)).cast("int").alias("missing_origin_cnt"),
        F.count_if(is_missing("location_name", _MISSING_PLACE)).cast("int").alias("missing_location_cnt"),
        F.count_if(is_missing("type", ("",))).cast("int").alias("missing_type_cnt"))


MART_BUILDERS = {
    "character_distribution": character_distribution,
    "location_population": location_population,
    "species_survival": species_survival,
    "character_migration": character_migration,
    "top_locations": top_locations,
    "data_quality": data_quality,
}


def status_by_location(stg: DataFrame) -> DataFrame:
    """Per raw current location: exact 'Alive', 'Dead', 'unknown' statuses and the total."""
    status = F.col("status")
    return stg.groupBy("location_name").agg(
        F.count_if(status == "Alive").alias("alive_cnt"),
        F.count_if(status == "Dead").alias("dead_cnt"),
        F.count_if(status == "unknown").alias("unknown_cnt"),
        F.count(F.lit(1)).alias("total_cnt"))


def migration_flows(stg: DataFrame) -> DataFrame:
    """Rows per (origin, current location) pair among rows whose two locations differ."""
    return (stg.where(distinct_from("origin_name", "location_name"))
            .groupBy(F.col("origin_name").alias("origin_location"),
                     F.col("location_name").alias("current_location"))
            .agg(F.count(F.lit(1)).alias("characters")))


def mart_consistency_checks(stg: DataFrame) -> DataFrame:
    """The laws tying the marts to staging, evaluated on marts built from ``stg``.

    Each mart contributes (metric, value) rows; one global aggregation turns
    them into the single output row.
    """
    pop = location_population(stg)

    def metric(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(F.lit(name).alias("metric"), F.coalesce(value, F.lit(0)).cast("bigint").alias("value"))

    parts = [
        metric(stg, "staging_rows", F.count(F.lit(1))),
        metric(character_distribution(stg), "distribution_sum", F.sum("cnt_characters")),
        metric(pop, "origin_sum", F.sum("cnt_origin_characters")),
        metric(pop, "current_sum", F.sum("cnt_current_characters")),
        metric(species_survival(stg), "survival_sum", F.sum("total_cnt")),
        metric(character_migration(stg), "migration_rows", F.count(F.lit(1))),
        metric(top_locations(stg, pop), "top_total_sum", F.sum("total_characters")),
    ]
    stacked = union_all(*parts)
    cols = ["staging_rows", "distribution_sum", "origin_sum", "current_sum", "survival_sum",
            "migration_rows", "top_total_sum"]
    row = stacked.agg(*[F.coalesce(F.sum(F.when(F.col("metric") == c, F.col("value"))), F.lit(0))
                        .cast("bigint").alias(c) for c in cols])
    first = F.col("staging_rows")
    consistent = F.lit(True)
    for c in cols[1:6]:
        consistent = consistent & (F.col(c) == first)
    consistent = consistent & (F.col("top_total_sum") == 2 * first)
    return row.withColumn("consistent", consistent)
