"""Staging profiles and pre-load audits: spellings, URL conflicts, duplicates, blockers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.functions.keys import blank_to_null, fold_key, normalize_key
from vaultwright.functions.text import episode_pieces
from vaultwright.operators.checks import too_long
from vaultwright.operators.relational import explode_roles, union_all


def _both_roles(stg: DataFrame) -> DataFrame:
    """(role, raw name, raw url) for origin and current location, one scan."""
    return explode_roles(stg, {
        "o": {"raw": F.col("origin_name"), "url": F.col("origin_url")},
        "c": {"raw": F.col("location_name"), "url": F.col("location_url")},
    })


def _spellings(raw: str):
    """Distinct raw values, NULL counted as one value."""
    return (F.count_distinct(raw) + F.max(F.when(F.col(raw).isNull(), 1).otherwise(0))).cast("int")


def location_name_variants(stg: DataFrame) -> DataFrame:
    """Per folded location key: raw spellings, role occurrences and the hub's business key."""
    roles = _both_roles(stg).select("raw", fold_key("raw").alias("location_key"),
                                    normalize_key("raw").alias("norm"))
    return roles.groupBy("location_key").agg(
        _spellings("raw").alias("spellings"), F.count(F.lit(1)).alias("occurrences"),
        F.min("norm").alias("business_key"))


def species_name_variants(stg: DataFrame) -> DataFrame:
    """Per folded species key: raw spellings, staging rows and the hub's business key."""
    rows = stg.select(F.col("species").alias("raw"), fold_key("species").alias("species_key"),
                      normalize_key("species").alias("norm"))
    return rows.groupBy("species_key").agg(
        _spellings("raw").alias("spellings"), F.count(F.lit(1)).alias("characters"),
        F.min("norm").alias("business_key"))


def location_population_normalised(stg: DataFrame) -> DataFrame:
    """Origin and current rows per folded location key, as the vault sees locations."""
    roles = _both_roles(stg).select("role", fold_key("raw").alias("location_key"),
                                    normalize_key("raw").alias("norm"))
    return roles.groupBy("location_key").agg(
        F.count_if(F.col("role") == "o").alias("origin_rows"),
        F.count_if(F.col("role") == "c").alias("current_rows"),
        F.min("norm").alias("business_key"))


def location_url_conflicts(stg: DataFrame) -> DataFrame:
    """Normalised names given two or more distinct non-blank URLs, and the URL kept."""
    pairs = _both_roles(stg).select(normalize_key("raw").alias("location_name"),
                                    blank_to_null("url").alias("url"))
    return (pairs.groupBy("location_name").agg(
        F.count_distinct("url").cast("int").alias("url_count"), F.max("url").alias("kept_url"),
        F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("url_count") >= 2))


def episode_cast_size(stg: DataFrame) -> DataFrame:
    """Per episode piece: staging rows listing it (once per row) and distinct non-NULL ids."""
    pieces = stg.select("id", F.explode(F.array_distinct(episode_pieces("episode"))).alias("episode"))
    return pieces.groupBy("episode").agg(F.count(F.lit(1)).alias("appearances"),
                                         F.count_distinct("id").alias("characters"))


def duplicate_character_records(stg: DataFrame) -> DataFrame:
    """Non-NULL ids on two or more rows, with the number of distinct rows among them.

    Repeated ids are found on the id column alone; only their rows are then
    compared in full, so wide rows are shuffled only for the duplicates.
    """
    counts = (stg.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).cast("int").alias("row_count")).where(F.col("row_count") > 1))
    rows = stg.join(counts, "id", "inner")
    return rows.groupBy("id", "row_count").agg(
        F.count_distinct(F.struct(*schemas.STAGING_COLUMNS)).cast("int").alias("variants"))


def column_completeness(stg: DataFrame) -> DataFrame:
    """Per staging column: NULLs, blanks, exact 'unknown' values and distinct values.

    Each column is read and counted by value on its own, so repeated values
    collapse before the shuffle and no row is copied per column.
    """
    def profile(name: str) -> DataFrame:
        value = F.col("value")
        blank, unknown = (F.lit(False), F.lit(False)) if name == "id" else (F.trim(value) == "", value == "unknown")
        rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
        return stg.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(name).alias("column_name"), rows(value.isNull()).alias("null_count"), rows(blank).alias("blank_count"),
            rows(unknown).alias("unknown_count"), F.count(value).alias("distinct_values"))

    return union_all(*[profile(name) for name in schemas.STAGING_COLUMNS])


# Staging value -> vault column it is stored in, with the column's varchar limit.
_CHARACTER_LIMITS = {
    "character_name": ("name", 255), "status": ("status", 100), "gender": ("gender", 100),
    "type": ("type", 255), "image": ("image", 500), "character_url": ("url", 500),
    "created": ("created", 100),
}
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def staging_load_blockers(stg: DataFrame) -> DataFrame:
    """Staging values that would make a load into an empty vault fail.

    Three passes over staging, each on the columns it needs: ids, location spellings, lengths.
    """
    ids = stg.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))
    found = F.array_compact(F.array(F.when(F.col("row_count") > 1, "duplicate_id"),
                                    F.when(~F.col("id").between(INT_MIN, INT_MAX), "id_out_of_range")))
    bad_ids = ids.select(F.explode(found).alias("blocker"), F.col("id").cast("string").alias("subject"), "row_count")

    urls = _both_roles(stg).groupBy(normalize_key("raw").alias("norm"), blank_to_null("url").alias("url")).agg(F.count(F.lit(1)).alias("n"))
    # The vault keeps the greatest URL of a name; its occurrences are at fault if it is too long.
    spellings = urls.groupBy("norm").agg(F.sum("n").alias("n"), F.max(F.struct("url", F.col("n").alias("uses"))).alias("kept"))
    case_variants = (spellings.groupBy(F.lower("norm").alias("subject"))
                     .agg(F.count(F.lit(1)).alias("_spellings"), F.sum("n").alias("row_count")).where(F.col("_spellings") >= 2)
                     .select(F.lit("location_case_variant").alias("blocker"), "subject", "row_count"))

    in_either_role = lambda values, n: sum(F.count_if(too_long(v, n)) for v in values)
    names = in_either_role([normalize_key("origin_name"), normalize_key("location_name")], 255)
    counts = {column: F.count_if(F.col("id").isNotNull() & too_long(source, n)) for column, (source, n) in _CHARACTER_LIMITS.items()}
    # The location's satellite stores the normalised name as well, with the hub's limit.
    counts |= {"location_business_key": names, "location_name": names,
               "species_business_key": F.count_if(too_long(normalize_key("species"), 255))}
    lengths = stg.agg(*[count.alias(column) for column, count in counts.items()]).select(F.inline(F.array(*[
        F.struct(F.lit("too_long").alias("blocker"), F.lit(column).alias("subject"), F.col(column).cast("bigint").alias("row_count"))
        for column in counts]))).where(F.col("row_count") > 0)
    long_urls = (spellings.where(too_long(F.col("kept.url"), 500)).agg(F.sum("kept.uses").alias("row_count")).where("row_count > 0")
                 .select(F.lit("too_long").alias("blocker"), F.lit("location_url").alias("subject"), "row_count"))
    return union_all(bad_ids, case_variants, lengths, long_urls)
