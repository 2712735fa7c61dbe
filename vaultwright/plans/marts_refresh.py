"""Rebuild the six reporting marts from staging and store each as a frozen table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright import schemas
from vaultwright.operators import marts
from vaultwright.operators.relational import union_all
from vaultwright.session import run_concurrently
from vaultwright.sources.tables import Warehouse


def refresh_marts(stg: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the six mart tables and return (mart_name, row_count) of what was stored.

    Each mart reads only its own staging columns from the columnar source,
    and the five independent marts are built concurrently; ``top_locations``
    then ranks the stored ``location_population`` rows instead of recounting
    staging.
    """
    first = ("character_distribution", "location_population", "species_survival",
             "character_migration", "data_quality")
    built = run_concurrently([lambda n=n: warehouse.marts.materialize(marts.MART_BUILDERS[n](stg), n)
                              for n in first])
    stored = dict(zip(first, built))
    stored["top_locations"] = warehouse.marts.materialize(
        marts.top_locations(stg, stored["location_population"]), "top_locations")
    return union_all(*[stored[m].agg(F.lit(m).alias("mart_name"), F.count(F.lit(1)).alias("row_count"))
                       for m in schemas.MARTS])
