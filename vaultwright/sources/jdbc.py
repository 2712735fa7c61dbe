"""Export of a snapshot to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_to_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` (schema included) with the rows of ``df``.

    ``properties`` carries the named connection's user, password and driver.
    Each write task opens its own connection, so ``partitions`` bounds the
    number of concurrent connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties))


def export_staging_to_database(stg: DataFrame, url: str, properties: dict[str, str], partitions: int,
                               table: str = "stg.characters") -> None:
    """Write the staging snapshot to the database's staging table, replacing it."""
    export_to_jdbc(stg, url, table, properties, partitions)
