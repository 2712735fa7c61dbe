"""Further Data Vaults by the character vault's rules: from any keyed tables, or beside the character vault.

Hubs hold each key once, satellites each version of its attributes, links each pair of keys. A load appends
what is not stored yet, after the integrity checks, and hubs first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.keys import hashdiff, hub_hash_key, link_hash_key
from vaultwright.model import VaultSpec, spec_by_names
from vaultwright.operators.checks import IntegrityError, violations
from vaultwright.operators.relational import union_distinct
from vaultwright.operators.vault import smallest_per_key, with_audit
from vaultwright.plans.vault_load import current_load_ts, materialize_deltas
from vaultwright.session import run_concurrently, work_dir
from vaultwright.sources.tables import TableStore


def load_rows(rows: dict[str, DataFrame], store: TableStore, load_ts=None, record_source: str = "source") -> VaultSpec:
    """Append to each table the ``rows`` it does not hold yet.

    ``rows`` are named and ordered as ``spec_by_names`` says, without load time and record source. A satellite row
    is new if its (key, hashdiff) pair was never stored. Raises ``IntegrityError``, with nothing appended, if
    the stored rows and the new ones together break a constraint.
    """
    load_ts = load_ts or current_load_ts()
    rows = {t: with_audit(df, load_ts, record_source) for t, df in rows.items()}
    spec = spec_by_names({t: df.schema for t, df in rows.items()})
    stored = {t: store.read_or_empty(t, spec.tables[t]) for t in rows}

    def unseen(t: str) -> DataFrame:
        keys = [c for c in (rows[t].columns[0], "hashdiff") if c in rows[t].columns]
        return rows[t].join(stored[t].select(*keys), keys, "left_anti").select(*rows[t].columns) if store.exists(t) else rows[t]

    new = materialize_deltas(store.spark, {t: unseen(t) for t in rows}, work_dir(store.spark, "vault-deltas"))
    problems = violations({t: stored[t].unionByName(new[t]) for t in rows}, spec)
    if problems:
        raise IntegrityError("vault load refused: " + "; ".join(problems))
    for tier in (spec.hubs, [t for t in rows if t not in spec.hubs]):
        run_concurrently([lambda t=t: store.append(new[t], t) for t in tier])
    return spec


# ---------------------------------------------------------------- keyed tables


@dataclass(frozen=True)
class Entity:
    """A source table that becomes a hub and a satellite. ``references`` maps its columns to the entities they name."""

    name: str
    table: str
    key: str
    references: dict[str, str] = field(default_factory=dict)


ORDERS = (Entity("order", "orders", "o_orderkey", {"o_custkey": "customer"}),
          Entity("customer", "customer", "c_custkey", {"c_nationkey": "nation"}),
          Entity("nation", "nation", "n_nationkey"))


def entity_rows(sources: dict[str, DataFrame], entities: tuple[Entity, ...]) -> dict[str, DataFrame]:
    """The rows of every hub, satellite and link. Rows without a key, and references without a value, give none."""
    hash_of = lambda name, key: hub_hash_key(name, F.col(key).cast("string"))
    keys = {e.name: [(e.table, e.key)] for e in entities}
    for e in entities:
        for column, name in e.references.items():
            keys[name].append((e.table, column))
    hubs, satellites, links = {}, {}, {}
    for e in entities:
        known = union_distinct(*[sources[t].select(F.col(c).cast("bigint").alias("key")).where("key IS NOT NULL") for t, c in keys[e.name]])
        hubs[f"hub_{e.name}"] = known.select(hash_of(e.name, "key").alias(f"{e.name}_hash_key"), F.col("key").alias(f"{e.name}_business_key"))
        present = sources[e.table].where(F.col(e.key).isNotNull())
        attributes = [c for c in present.columns if c != e.key]
        satellites[f"satellite_{e.name}_details"] = present.select(
            hash_of(e.name, e.key).alias(f"{e.name}_hash_key"), hashdiff(*[F.col(c).cast("string") for c in attributes]).alias("hashdiff"), *attributes)
        for column, name in e.references.items():
            links[f"link_{e.name}_{name}"] = present.where(F.col(column).isNotNull()).select(
                link_hash_key(f"{e.name}_{name}", e.key, F.col(column).cast("string")).alias(f"{e.name}_{name}_hash_key"),
                hash_of(e.name, e.key).alias(f"{e.name}_hash_key"), hash_of(name, column).alias(f"{name}_hash_key"))
    return hubs | satellites | links


def newest(df: DataFrame, key: str) -> DataFrame:
    """The row stored last for each ``key``; of equal times, that with the smallest first column."""
    order = Window.partitionBy(key).orderBy(F.desc("load_timestamp"), df.columns[0])
    return df.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def readable_orders(store: TableStore) -> DataFrame:
    """One row per order of the hub, with what is known last of it, its customer and the customer's nation."""
    def latest(table: str, key: str, **columns: str) -> DataFrame:
        return newest(store.read(table), key).select(key, *[F.col(c).alias(name) for name, c in columns.items()])

    nations = latest("satellite_nation_details", "nation_hash_key", nation_name="n_name")
    customers = (store.read("hub_customer").select("customer_hash_key")
                 .join(latest("satellite_customer_details", "customer_hash_key", customer_name="c_name", market_segment="c_mktsegment"), "customer_hash_key", "left")
                 .join(latest("link_customer_nation", "customer_hash_key", nation_hash_key="nation_hash_key"), "customer_hash_key", "left")
                 .join(nations, "nation_hash_key", "left"))
    return (store.read("hub_order").select("order_hash_key", F.col("order_business_key").alias("order_key"))
            .join(latest("satellite_order_details", "order_hash_key", order_status="o_orderstatus", total_price="o_totalprice"), "order_hash_key", "left")
            .join(latest("link_order_customer", "order_hash_key", customer_hash_key="customer_hash_key"), "order_hash_key", "left")
            .join(customers, "customer_hash_key", "left")
            .select("order_key", "order_hash_key", "customer_hash_key", "nation_hash_key", "order_status", "total_price",
                    "customer_name", "market_segment", "nation_name"))


# ---------------------------------------------------------------- episodes


def episode_rows(stg: DataFrame) -> dict[str, DataFrame]:
    """A hub of episodes and their links to characters, from the comma-joined episode lists.

    Episodes that differ only in case are one, with the smallest spelling as business key. Rows without an
    id give hub rows only.
    """
    names = F.filter(F.transform(F.split("episode", ",", -1), lambda part: F.trim(part)), lambda part: part != "")
    listed = stg.select("id", F.explode(F.array_distinct(names)).alias("episode_business_key"))
    folded = F.lower("episode_business_key")
    spelled = listed.select(hub_hash_key("episode", folded).alias("episode_hash_key"), "episode_business_key")
    links = listed.where("id IS NOT NULL").select(
        link_hash_key("character_episode", "id", folded).alias("character_episode_hash_key"),
        hub_hash_key("character", F.col("id").cast("string")).alias("character_hash_key"), hub_hash_key("episode", folded).alias("episode_hash_key"))
    return {"hub_episode": smallest_per_key(spelled, "episode_hash_key", "episode_business_key"), "link_character_episode": links.distinct()}
