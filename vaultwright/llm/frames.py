"""Small DataFrame steps that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later jobs read the same rows, whichever executors are lost.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def inner_name(df: DataFrame, column: str) -> str:
    """What ``carried`` calls ``column``."""
    return f"in_{df.columns.index(column)}"


def carried(df: DataFrame, **more: F.Column) -> DataFrame:
    """``df`` with its columns renamed ``in_0``, ``in_1``, ..., so that an operator's own names are free, and ``more`` columns."""
    return df.select(*[F.col(f"`{c}`").alias(inner_name(df, c)) for c in df.columns], *[c.alias(name) for name, c in more.items()])


def restored(work: DataFrame, df: DataFrame, *added: str) -> DataFrame:
    """The carried columns under their names in ``df``, and the ``added`` ones, which replace any of the same name."""
    replaced = {name.lower() for name in added}
    return work.select(*[F.col(inner_name(df, c)).alias(c) for c in df.columns if c.lower() not in replaced], *added)


def placed(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``place``, each row's position (from 0) in the given order of all rows.

    Ranges of the order are sorted side by side; only their row counts reach the driver. ``df`` should be a
    stored table, since it is read twice. Rows equal in the order share it in a fixed, unspecified way.
    """
    keys = [*order, F.xxhash64(*df.columns)]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    ranges = stored(ranges, "placed")
    before, first = [], 0
    for r in sorted(ranges.groupBy("_range").count().collect()):
        before.append((r["_range"], first))
        first += r["count"]
    offsets = df.sparkSession.createDataFrame(before, "_range int, _first long")
    return ranges.join(F.broadcast(offsets), "_range").withColumn("place", F.col("place") + F.col("_first")).drop("_range", "_first")


def stratified_sample(df: DataFrame, column: str, per_value: int, seed: int = 7) -> tuple[DataFrame, dict]:
    """About ``per_value`` random rows for each non-null value of ``column``, and each value's count in ``df``."""
    counts = {r[column]: r["count"] for r in df.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
    fractions = {value: min(1.0, per_value / n) for value, n in counts.items()}
    return (df.sampleBy(column, fractions, seed) if fractions else df.limit(0)), counts


def greatest_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of each id with a ``label`` of 0 or 1; an id with several has the greatest."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> tuple[DataFrame, dict]:
    """``docs`` (doc_id, ...) with a ``label`` of 0 or 1, for a bounded sample of the labelled ids.

    The ids are drawn first, so they are few enough to broadcast and no text is shuffled. An id
    with several labels has the greatest.
    """
    sample, counts = stratified_sample(greatest_labels(labels, label), "label", per_value)
    return docs.join(F.broadcast(sample), "doc_id"), counts


def small_batches(spark: SparkSession, limit: str = "8m") -> None:
    """Let the session hand at most ``limit`` of rows at once to Python, so that long texts fit in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", limit)


def id_remainder(column: str, divisor: int) -> F.Column:
    """CRC-32 of the id's decimal text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
