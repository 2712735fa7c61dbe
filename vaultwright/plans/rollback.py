"""Undoes vault loads: removes what was loaded after a chosen time from all vault tables together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.operators.checks import IntegrityError, referred_keys, referring_keys
from vaultwright.operators.relational import union_all
from vaultwright.operators.vault import timestamp_literal
from vaultwright.sources.tables import TableStore


def loaded_later(keep_until) -> Column:
    """Rows that a rollback to ``keep_until`` removes. A row without a load time stays."""
    return F.coalesce(F.col("load_timestamp") > timestamp_literal(keep_until), F.lit(False))


def cut_references(stored: dict[str, DataFrame], keep_until) -> list[str]:
    """References from rows that would stay to hub rows that would go; empty when there are none."""
    later = loaded_later(keep_until)
    going = referred_keys({t: df.where(later) for t, df in stored.items()})
    staying = referring_keys({t: df.where(~later) for t, df in stored.items()})
    found = (staying.join(going, ["parent_table", "_key"], "left_semi")
             .groupBy("child_table", "child_column", "parent_table").agg(F.sum("_n").alias("n")).collect())
    return [f"{r.child_table}.{r.child_column} -> {r.parent_table}: {r.n}" for r in sorted(found)]


def roll_back(stored: dict[str, DataFrame], target: TableStore, keep_until) -> DataFrame:
    """Store the rows of ``stored`` loaded up to ``keep_until`` as the vault tables of ``target``.

    Returns (table_name, rows_removed, row_count), a row for each vault table. Raises ``IntegrityError``
    before anything is written if a row that stays would lose its hub row. To undo loads in place,
    ``stored`` holds the tables of ``target`` itself.
    """
    later = loaded_later(keep_until)
    counts = union_all(*[stored[t].agg(F.lit(t).alias("table_name"), F.count_if(later).alias("rows_removed"),
                                       F.count_if(~later).alias("row_count")) for t in schemas.VAULT_TABLES]).collect()
    problems = cut_references(stored, keep_until)
    if problems:
        raise IntegrityError("rollback refused, rows that stay need hub rows that go: " + "; ".join(problems))
    target.overwrite_all({t: stored[t].where(~later) for t in schemas.VAULT_TABLES})
    return target.spark.createDataFrame(counts, "table_name string, rows_removed bigint, row_count bigint")
