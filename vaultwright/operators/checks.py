"""Integrity checks that a relational database would enforce on the vault.

Parquet tables accept duplicate keys, NULLs and over-long text, so each
declared constraint is a job returning its violations, one row per declared
constraint (also when it holds). A loader runs them on the rows it is about
to store and refuses to write when any count is above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.keys import compact_key
from vaultwright.model import CHARACTER_VAULT, VaultSpec
from vaultwright.operators.relational import sized_side, union_all
from vaultwright.session import run_concurrently


class IntegrityError(RuntimeError):
    """A vault constraint is violated by the rows about to be stored."""


def check_unique(df: DataFrame, table: str, keys: tuple) -> DataFrame:
    """Key values held by more than one row and the rows beyond the first; NULL keys skipped."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    dup = df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.count(F.lit(1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"))


def declared_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """The values of all declared keys, stacked: (number of the declared key, its columns as one text).

    The columns are joined with a control character (U+0001), which hex hash keys, timestamps and integers
    never contain. Values with a NULL are left out.
    """
    return union_all(*[tables[t].where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).selectExpr(
        f"{number} AS _number", f"concat_ws(char(1), {', '.join(f'CAST(`{k}` AS STRING)' for k in keys)}) AS _key")
        for number, (t, keys) in enumerate(spec.unique_keys)])


def check_unique_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """All declared keys checked together. Keys that hold appear with zero counts.

    Repeated keys have repeated 64-bit hashes, which are all that is shuffled of the whole tables. The keys
    themselves are then compared where a hash is repeated.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = declared_keys(tables, spec).withColumn("_hash", F.xxhash64("_key"))
    repeated = sized_side(keys.groupBy("_number", "_hash").count().where("count > 1").select("_number", "_hash"))
    dup = (keys.join(repeated, ["_number", "_hash"], "left_semi").groupBy("_number", "_key")
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .groupBy("_number")
           .agg(F.count(F.lit(1)).alias("duplicate_keys"), F.sum(F.col("_n") - 1).alias("excess_rows")))
    declared = spark.createDataFrame([(n, t, ",".join(k)) for n, (t, k) in enumerate(spec.unique_keys)],
                                     "_number int, table_name string, key_columns string")
    return declared.join(dup, "_number", "left").select(
        "table_name", "key_columns",
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce("excess_rows", F.lit(0)).cast("bigint").alias("excess_rows"))


def _stack(df: DataFrame, table: str, values: dict, value_name: str, extra: dict | None = None) -> DataFrame:
    """One aggregation per table, then one output row per measured column."""
    row = df.agg(*[v.alias(c) for c, v in values.items()])
    extra = extra or {}
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        *[F.lit(x).alias(k) for k, x in extra.get(c, {}).items()],
                        F.col(c).cast("bigint").alias(value_name))
               for c in values]
    return row.select(F.inline(F.array(*structs)))


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    return _stack(df, table, {c: F.count_if(F.col(c).isNull()) for c in cols}, "null_count")


def check_required_values(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """NULL counts of every required column (one row each, also when zero)."""
    report = column_report(tables, spec).where(F.col("check") == "not_null")
    return report.select("table_name", "column_name", F.col("violations").alias("null_count"))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL value matches no parent key (exact text comparison)."""
    keys = parent.select(F.col(parent_col).alias(child_col))
    return child.select(child_col).where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def referring_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """Every declared reference's distinct values (``_key``) with their number of rows (``_n``).

    Rows are counted per value first (hot keys collapse map-side), so a join sees each value once
    however many rows hold it.
    """
    children = union_all(*[tables[fk.child_table].where(f"`{fk.child_column}` IS NOT NULL").selectExpr(
        f"'{fk.child_table}' AS child_table", f"'{fk.child_column}' AS child_column", f"'{fk.parent_table}' AS parent_table",
        f"CAST(`{fk.child_column}` AS STRING) AS _key") for fk in spec.foreign_keys])
    return children.groupBy("child_table", "child_column", "parent_table", "_key").agg(F.count(F.lit(1)).alias("_n"))


def referred_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """The keys (``parent_table``, ``_key``) that references can point to."""
    keys = {(fk.parent_table, fk.parent_column) for fk in spec.foreign_keys}
    return union_all(*[tables[t].selectExpr(f"'{t}' AS parent_table", f"CAST(`{c}` AS STRING) AS _key") for t, c in sorted(keys)])


def missing_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """The (``_parent``, ``_compact``) keys that references name and the parent table, given by its place in ``spec``, lacks.

    References and parent keys meet in one aggregation of short rows, in which hot keys collapse map-side.
    """
    place = {t: n for n, t in enumerate(spec.tables)}
    uses = {(fk.child_table, fk.child_column, fk.parent_table, False) for fk in spec.foreign_keys}
    uses |= {(fk.parent_table, fk.parent_column, fk.parent_table, True) for fk in spec.foreign_keys}
    keys = union_all(*[tables[t].select(F.lit(place[parent]).alias("_parent"), compact_key(F.col(c).cast("string")).alias("_compact"),
                                        F.lit(listed).alias("_listed")) for t, c, parent, listed in sorted(uses)])
    return (keys.where("_compact IS NOT NULL").groupBy("_parent", "_compact").agg(F.max("_listed").alias("_listed"))
            .where("NOT _listed").select("_parent", "_compact"))


def check_foreign_keys(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """All references checked together; those that hold report zero. Rows are counted only for keys found missing."""
    spark = next(iter(tables.values())).sparkSession
    place = {t: n for n, t in enumerate(spec.tables)}
    missing = sized_side(missing_keys(tables, spec))
    named = union_all(*[tables[fk.child_table].select(
        F.lit(fk.child_table).alias("child_table"), F.lit(fk.child_column).alias("child_column"), F.lit(place[fk.parent_table]).alias("_parent"),
        compact_key(F.col(fk.child_column).cast("string")).alias("_compact")) for fk in spec.foreign_keys])
    orphans = named.join(missing, ["_parent", "_compact"], "left_semi").groupBy("child_table", "child_column").agg(
        F.count(F.lit(1)).alias("orphan_rows"))
    declared = spark.createDataFrame([(fk.child_table, fk.child_column, fk.parent_table) for fk in spec.foreign_keys],
                                     "child_table string, child_column string, parent_table string")
    return declared.join(orphans, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))


def too_long(c, n: int):
    """Longer than n characters once trailing spaces, which storage would cut, are removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(F.rtrim(col)) > n


def check_max_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    values = {c: F.count_if(too_long(c, n)) for c, n in limits.items()}
    extra = {c: {"max_length": n} for c, n in limits.items()}
    out = _stack(df, table, values, "violations", extra)
    return out.select("table_name", "column_name", F.col("max_length").cast("int"), "violations")


def check_max_lengths(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """Over-long values of every limited column (one row each, also when zero)."""
    report = column_report(tables, spec).where(F.col("check") == "max_length")
    return report.select("table_name", "column_name", "max_length", "violations")


def column_report(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> DataFrame:
    """NULL counts of required columns and over-long values of limited columns.

    One aggregation per table serves both checks, so each table is scanned
    once for them. Columns: (check, table_name, column_name, max_length, violations).
    The counts are written as SQL text, which Spark takes in one piece; built from
    column objects, these few dozen would take longer to plan than to run.
    """
    def count(check: str, table: str, column: str, limit: str, violated: str) -> str:
        return (f"struct('{check}' AS check, '{table}' AS table_name, '{column}' AS column_name, CAST({limit} AS INT) AS max_length, "
                f"count_if({violated}) AS violations)")

    parts = []
    for t in spec.load_order:
        counts = [count("not_null", t, c, "NULL", f"`{c}` IS NULL") for tt, c in spec.required if tt == t]
        counts += [count("max_length", t, c, str(n), f"length(rtrim(`{c}`)) > {n}") for tt, c, n in spec.max_lengths if tt == t]
        if counts:
            parts.append(tables[t].selectExpr(f"array({', '.join(counts)}) AS counts").selectExpr("inline(counts)"))
    return union_all(*parts)


def _unique_report(tables: dict[str, DataFrame], spec: VaultSpec) -> DataFrame:
    return check_unique_keys(tables, spec).select(
        F.lit("unique").alias("check"), "table_name", F.col("key_columns").alias("column_name"),
        F.col("excess_rows").alias("violations"))


def _reference_report(tables: dict[str, DataFrame], spec: VaultSpec) -> DataFrame:
    return check_foreign_keys(tables, spec).select(
        F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
        F.concat("child_column", F.lit(" -> "), "parent_table").alias("column_name"),
        F.col("orphan_rows").alias("violations"))


#: The four checks, each frame with (check, table_name, column_name, violations).
CHECK_REPORTS = (_unique_report, column_report, _reference_report)


def violations(tables: dict[str, DataFrame], spec: VaultSpec = CHARACTER_VAULT) -> list[str]:
    """Describe every violated constraint; empty when all hold.

    The reports have one row per declared constraint (a few dozen in all),
    so collecting them is bounded by the vault's declaration, not by the
    data. The independent check jobs are submitted concurrently.
    """
    results = run_concurrently([lambda r=r: r(tables, spec).where(F.col("violations") > 0).collect() for r in CHECK_REPORTS])
    return [f"{row.check} {row.table_name}.{row.column_name}: {row.violations}" for rows in results for row in rows]


def new_row_violations(stored: dict[str, DataFrame], new: dict[str, DataFrame],
                       spec: VaultSpec = CHARACTER_VAULT) -> list[str]:
    """Violations that appending ``new`` to ``stored`` would introduce.

    Equal to :func:`violations` on stored plus new rows whenever the stored
    tables already satisfy the constraints, which holds when every write goes
    through a checked load. Only the new rows are aggregated; stored tables
    are scanned for the keys the new rows carry (a broadcast of those keys
    when they are few), so no stored key is shuffled.
    """
    # Unique keys: duplicates among the new rows, and new keys already stored.
    found = [f"unique {r.table_name}.{r.key_columns}: {r.excess_rows}"
             for r in check_unique_keys(new, spec).where("excess_rows > 0").collect()]
    fresh = sized_side(declared_keys(new, spec).distinct())
    for r in declared_keys(stored, spec).join(fresh, ["_number", "_key"], "left_semi").groupBy("_number").count().collect():
        table, keys = spec.unique_keys[r["_number"]]
        found.append(f"unique {table}.{','.join(keys)}: {r['count']} already stored")
    # NULLs and lengths: the new rows only.
    found += [f"{r.check} {r.table_name}.{r.column_name}: {r.violations}"
              for r in column_report(new, spec).where("violations > 0").collect()]
    # References: new child values must match a stored or new parent key.
    wanted = sized_side(referring_keys(new, spec))
    parents = union_all(referred_keys(stored, spec), referred_keys(new, spec))
    known = parents.join(wanted, ["parent_table", "_key"], "left_semi").distinct()
    orphans = (wanted.join(known, ["parent_table", "_key"], "left_anti")
               .groupBy("child_table", "child_column", "parent_table").agg(F.sum("_n").alias("n")))
    return found + [f"foreign_key {r.child_table}.{r.child_column} -> {r.parent_table}: {r.n}" for r in orphans.collect()]
