"""Judges which staging rows the vault can take together, with every reason against the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.functions.keys import blank_to_null, fold_key, normalize_key
from vaultwright.operators.profiling import _CHARACTER_LIMITS, INT_MAX, INT_MIN, too_long
from vaultwright.operators.relational import explode_roles, sized_side

REASONS = ("repeated_row", "duplicate_id", "location_case_variant", "too_long", "id_out_of_range")


def _has_long_value() -> Column:
    """A value over the limit of a vault column it feeds. Character attributes feed none without an id."""
    attributes = [too_long(source, n) for source, n in _CHARACTER_LIMITS.values()]
    places = [too_long(normalize_key(c), 255) for c in ("origin_name", "location_name", "species")]
    places += [too_long(blank_to_null(c), 500) for c in ("origin_url", "location_url")]
    return (F.col("id").isNotNull() & F.greatest(*[F.coalesce(a, F.lit(False)) for a in attributes])) | F.greatest(
        *[F.coalesce(p, F.lit(False)) for p in places])


def _with_repeats(stg: DataFrame) -> DataFrame:
    """``stg`` with ``copy``, which counts the equal rows of an id, and ``several``: whether the id has different rows.

    Only rows of repeated ids are grouped; the others pass through where they are.
    """
    counts = stg.where("id IS NOT NULL").groupBy("id").count().where("count > 1")
    repeated = sized_side(counts.select("id"))
    once = stg.join(repeated, "id", "left_anti").withColumns({"copy": F.lit(1).cast("bigint"), "several": F.lit(False)})
    distinct = stg.join(repeated, "id", "left_semi").groupBy(*schemas.STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    several = sized_side(distinct.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("several")))
    again = distinct.join(several, "id", "left").select(
        *schemas.STAGING_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")).alias("copy"), F.coalesce("several", F.lit(False)).alias("several"))
    return once.select(*again.columns).unionByName(again)


def _rejected_spellings(rows: DataFrame) -> DataFrame:
    """Location names that differ only in case from one that occurs more often, or as often and is smaller."""
    names = explode_roles(rows, {"o": {"key": fold_key("origin_name"), "spelling": normalize_key("origin_name")},
                                 "c": {"key": fold_key("location_name"), "spelling": normalize_key("location_name")}})
    used = names.groupBy("key", "spelling").count()
    best = used.groupBy("key").agg(F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("best"), F.count(F.lit(1)).alias("n"))
    return used.join(best.where("n > 1"), "key").where("spelling <> best").select("spelling")


def with_reasons(stg: DataFrame) -> DataFrame:
    """``stg`` with ``reasons``, an array that is empty for rows the vault can take along with the other such rows.

    Of equal rows with an id one stays, and the others are 'repeated_row'. Every other reason is judged on its own
    over all rows that stay: 'duplicate_id' for all rows of an id that has different ones,
    'location_case_variant', 'too_long' and 'id_out_of_range' (beyond 32 bits).
    """
    marked = _with_repeats(stg)
    rejected = sized_side(_rejected_spellings(marked.where("copy = 1")))
    for role in ("origin_name", "location_name"):
        variant = rejected.select(F.col("spelling").alias(f"{role}_variant"))
        marked = marked.join(variant, normalize_key(role) == F.col(f"{role}_variant"), "left")
    found = {"duplicate_id": F.col("several"),
             "location_case_variant": F.col("origin_name_variant").isNotNull() | F.col("location_name_variant").isNotNull(),
             "too_long": _has_long_value(), "id_out_of_range": ~F.col("id").between(INT_MIN, INT_MAX)}
    reasons = F.when(F.col("copy") > 1, F.array(F.lit("repeated_row"))).otherwise(
        F.array_compact(F.array(*[F.when(condition, name) for name, condition in found.items()])))
    return marked.select(*schemas.STAGING_COLUMNS, reasons.alias("reasons"))
