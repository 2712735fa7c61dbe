"""Staging, marts and vault under names that SQL users can query: ``stg``, ``pres`` and ``dv``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.operators import marts
from vaultwright.operators.relational import union_all
from vaultwright.session import run_concurrently

NAMESPACES = ("stg", "pres", "dv")


def publish_table(df: DataFrame, name: str) -> None:
    """Store ``df`` and let ``name`` (namespace.table) refer to it.

    The rows are written in full beside the earlier ones, which the name refers to until then.
    """
    spark, (namespace, table) = df.sparkSession, name.split(".")
    home = spark.sql(f"DESCRIBE NAMESPACE {namespace}").where("info_name = 'Location'").first()["info_value"]
    path = f"{home}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def publish_named_tables(stg: DataFrame, vault: dict[str, DataFrame]) -> DataFrame:
    """Publish fifteen tables; returns (table_name, row_count, column_names) as SQL sees them."""
    spark: SparkSession = stg.sparkSession
    for namespace in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    tables = {"stg.characters": stg} | {f"pres.{m}": marts.MART_BUILDERS[m](stg) for m in schemas.MARTS}
    tables |= {f"dv.{t}": vault[t] for t in schemas.VAULT_TABLES}
    run_concurrently([lambda n=n, df=df: publish_table(df, n) for n, df in tables.items()])
    return union_all(*[spark.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                          F.lit(",".join(df.columns)).alias("column_names")) for n, df in tables.items()])
