"""Parquet tables addressed by name under a root folder.

A table is ``<root>/<name>.parquet``: a single file for a delivered snapshot
or a folder of part files for a table this library writes. Spark reads both
the same way, so one store type serves delivered data and written warehouses.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultwright.session import run_concurrently


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, creating the target's parent."""
    fs, old = _hadoop_path(spark, source)
    new = _hadoop_path(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that the optimizer recognises as such, so that unions and joins with it cost nothing."""
    return spark.range(1).where("false").selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


@dataclass
class TableStore:
    """Tables under ``root``. With ``base``, a folder that is only read, each table continues
    the one of that name there: reads give the rows of both, and appends go to ``root``.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stored_paths(self, name: str) -> list[str]:
        """Where the table's rows lie; empty if there is no such table."""
        continued = [f"{self.base}/{name}.parquet"] if self.base else []
        return [p for p in [*continued, self.path(name)] if path_exists(self.spark, p)]

    def exists(self, name: str) -> bool:
        return bool(self.stored_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with a schema, only its columns, in its order and types."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(self.stored_paths(name) or [self.path(name)]))

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return no_rows(self.spark, schema)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace one table, schema included; see ``overwrite_all``."""
        self.overwrite_all({name: df})

    def overwrite_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace tables together, once all the new ones are written in full.

        A failed write leaves every stored table as it was. Replaced versions move to
        ``_replaced`` under the root, where they can be read or cleared away later.
        """
        self._refuse_continued(tables)
        fresh = {name: f"{self.root}/_fresh/{name}-{uuid.uuid4().hex[:12]}" for name in tables}
        run_concurrently([lambda n=n, df=df: df.write.parquet(fresh[n]) for n, df in tables.items()])
        self.replace_by(fresh)

    def _refuse_continued(self, names) -> None:
        for name in names:
            if self.base and path_exists(self.spark, f"{self.base}/{name}.parquet"):
                raise ValueError(f"{name} continues a table that is only read, so it can't be replaced")

    def replace_by(self, fresh: dict[str, str]) -> None:
        """Let written folders take the place of tables, in the order given, and all of them or none.

        The folders must lie on the file system of this store. They are moved, not copied.
        """
        self._refuse_continued(fresh)
        version, moved = uuid.uuid4().hex[:12], []
        try:
            for name in fresh:
                if path_exists(self.spark, self.path(name)):
                    moved.append((self.path(name), f"{self.root}/_replaced/{name}-{version}"))
                    move(self.spark, *moved[-1])
                moved.append((fresh[name], self.path(name)))
                move(self.spark, *moved[-1])
        except Exception:
            for source, target in reversed(moved):
                if path_exists(self.spark, target) and not path_exists(self.spark, source):
                    move(self.spark, target, source)
            raise

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def append_written(self, folder: str, name: str) -> None:
        """Append the rows written in ``folder``, on the file system of this store, by moving its files into the table."""
        if not path_exists(self.spark, self.path(name)):
            move(self.spark, folder, self.path(name))
            return
        fs, hpath = _hadoop_path(self.spark, folder)
        for part in fs.listStatus(hpath):
            file = part.getPath().getName()
            if not file.startswith(("_", ".")):
                move(self.spark, f"{folder}/{file}", f"{self.path(name)}/{file}")

    def create_empty(self, name: str, schema: T.StructType) -> None:
        """Drop and recreate the table as an empty one with the given schema."""
        self.overwrite(no_rows(self.spark, schema), name)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as a replaced, frozen table and return the stored rows."""
        self.overwrite(df, name)
        return self.read(name)


@dataclass
class Warehouse:
    """The three namespaces of the warehouse plus a quarantine area.

    ``stg`` holds the staging snapshot, ``pres`` the marts and ``dv`` the vault.
    """

    staging: TableStore
    marts: TableStore
    vault: TableStore
    quarantine: TableStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        root = root.rstrip("/")
        return cls(TableStore(spark, f"{root}/stg"), TableStore(spark, f"{root}/pres"),
                   TableStore(spark, f"{root}/dv"), TableStore(spark, f"{root}/quarantine"))

    @classmethod
    def flat(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A delivered snapshot: every table directly under one folder."""
        store = TableStore(spark, root.rstrip("/"))
        return cls(store, store, store, store)

    def continuing(self, root: str) -> "Warehouse":
        """This warehouse with a vault that continues the one delivered under ``root``."""
        return replace(self, vault=replace(self.vault, base=root.rstrip("/")))

    def create_namespaces(self) -> None:
        for store in (self.staging, self.marts, self.vault, self.quarantine):
            make_dirs(store.spark, store.root)
