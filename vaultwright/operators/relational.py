"""Generic relational building blocks used by the marts and vault jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL forms a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_count(df: DataFrame, keys: list[str], predicates: dict[str, Column],
                      total: str | None = None) -> DataFrame:
    """Several ``COUNT(*) FILTER (WHERE p)`` columns per group, optionally with a total."""
    aggs = [F.count_if(p).alias(n) for n, p in predicates.items()]
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def global_count(df: DataFrame, predicates: dict[str, Column | None]) -> DataFrame:
    """Ungrouped plain (predicate None) or filtered counts; one row of zeros on empty input."""
    return df.agg(*[(F.count(F.lit(1)) if p is None else F.count_if(p)).alias(n)
                    for n, p in predicates.items()])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, duplicates kept."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION``: stacked frames with whole-row duplicates removed."""
    return union_all(*dfs).distinct()


def rank_descending(df: DataFrame, measure: str, name: str) -> DataFrame:
    """``RANK() OVER (ORDER BY measure DESC)`` without a single-partition sort.

    The rank of a value is 1 plus the number of rows with a greater value, so
    it is computed on the histogram of distinct values and joined back. The
    histogram is broadcast; callers use this for count measures, whose
    distinct values are at most sqrt(2N)+1 when the counts sum to N, so its
    size is bounded well below the broadcast limit at any scale.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        measure, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias(name))
    return df.join(F.broadcast(ranks), measure, "left")


def top_k(df: DataFrame, order: list[Column], k: int | None = 10) -> DataFrame:
    """First k rows in the given order (all rows when k is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def explode_roles(df: DataFrame, roles: dict[str, dict[str, Column]]) -> DataFrame:
    """One output row per (input row, role): ``roles`` maps a role name to its columns.

    Lets a query read several column groups of one scan (origin and current
    location, say) without scanning or shuffling the table twice.
    """
    structs = [F.struct(F.lit(role).alias("role"), *[c.alias(n) for n, c in cols.items()])
               for role, cols in roles.items()]
    return df.select(F.inline(F.array(*structs)))


class MissingColumnError(KeyError):
    """A required input column is absent."""


def select_columns(df: DataFrame, keep: list[str], rename: dict[str, str] | None = None,
                   drop: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` in that order (renamed per ``rename``), minus ``drop``; a missing column raises."""
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing columns: {missing}")
    rename, drop = rename or {}, set(drop or ())
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in keep if c not in drop])


def flatten_struct(df: DataFrame, col: str, fields: list[str], drop: bool = True) -> DataFrame:
    """Add ``<col>_<field>`` for each field (NULL when the struct or the field is NULL)."""
    out = df.select("*", *[F.col(col).getField(f).alias(f"{col}_{f}") for f in fields])
    return out.drop(col) if drop else out


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows with a business key."""
    return df.where(F.col(col).isNotNull())


def full_outer_merge(a: DataFrame, b: DataFrame, key: str, fill: dict[str, int] | None = None) -> DataFrame:
    """Full join on ``key =`` (NULL keys never match), coalescing the key and filling absent columns."""
    joined = a.alias("_a").join(b.alias("_b"), F.col(f"_a.{key}") == F.col(f"_b.{key}"), "full")
    others = [c for c in a.columns if c != key] + [c for c in b.columns if c != key]
    fill = fill or {}
    cols = [F.coalesce(F.col(f"_a.{key}"), F.col(f"_b.{key}")).alias(key)]
    for c in others:
        side = "_a" if c in a.columns else "_b"
        expr = F.col(f"{side}.{c}")
        cols.append((F.coalesce(expr, F.lit(fill[c])) if c in fill else expr).alias(c))
    return joined.select(*cols)


def group_max(df: DataFrame, key: str, col: str) -> DataFrame:
    """Greatest non-NULL value per key (NULL when there is none).

    Distinct (key, value) pairs are formed by a hash aggregate first, so a
    hot key collapses map-side before the sort-based ``max`` of strings.
    """
    return df.select(key, col).distinct().groupBy(key).agg(F.max(col).alias(col))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row ``SELECT DISTINCT``."""
    return df.distinct()


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns (ANSI: an out-of-range value fails instead of wrapping)."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def zero_fill_add(*cols) -> Column:
    """Sum of counts, an absent (NULL) count taken as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
    return total


def left_join_chain(df: DataFrame, steps: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join ``df`` with each (frame, key) in turn, keeping every row of ``df``."""
    for other, key in steps:
        df = df.join(other, key, "left")
    return df


# Budget for broadcasting a join side whose size is counted at run time.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row size for broadcast budgeting (strings taken as 48 bytes)."""
    fixed = {"long": 8, "bigint": 8, "int": 4, "integer": 4, "boolean": 1, "double": 8,
             "timestamp": 8, "timestamp_ntz": 8, "date": 4}
    return 16 + sum(fixed.get(t, 48) for _, t in df.dtypes)


def sized_side(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when a count shows it fits in ``max_bytes``.

    The frame is first checkpointed to the shared checkpoint folder, so the
    count and the join read the same rows and its lineage is cut; above the
    budget the join shuffles as usual.
    """
    from vaultwright.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    fits = fixed.count() * estimated_row_bytes(fixed) <= max_bytes
    return F.broadcast(fixed) if fits else fixed
