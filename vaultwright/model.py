"""Declarative description of a Data Vault: its tables, keys and constraints.

The loaders and integrity checks are generic over this description; the
character warehouse below is one instance of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from vaultwright import schemas


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class VaultSpec:
    """Tables (name -> schema) in load order plus their declared constraints."""

    tables: dict
    load_order: tuple
    unique_keys: tuple            # (table, (columns...)) primary and unique business keys
    required: tuple               # (table, column) NOT NULL columns
    foreign_keys: tuple           # ForeignKey
    max_lengths: tuple            # (table, column, n) varchar(n) limits
    hubs: tuple = field(default=())

    def columns(self, table: str) -> list[str]:
        return [f.name for f in self.tables[table].fields]


def spec_by_names(tables: dict[str, T.StructType]) -> VaultSpec:
    """The constraints that follow from the tables' names and columns.

    Tables are ``hub_<entity>``, ``satellite_...`` and ``link_...``, in load order, each with its own hash key
    first. In satellites and links, ``<entity>_hash_key`` refers to that entity's hub, if it is among the tables.
    """
    unique, required, references = [], [], []
    for name, schema in tables.items():
        columns = [f.name for f in schema.fields]
        if name.startswith("hub_"):
            unique += [(name, (columns[0],)), (name, (columns[1],))]
        else:
            unique.append((name, (columns[0], "load_timestamp") if name.startswith("satellite_") else (columns[0],)))
            references += [ForeignKey(name, c, hub, c) for c in columns for hub in [f"hub_{c.removesuffix('_hash_key')}"]
                           if c.endswith("_hash_key") and hub in tables]
        filled = (columns[0], "load_timestamp", "record_source", "hashdiff") if name.startswith("satellite_") else columns
        required += [(name, c) for c in filled]
    return VaultSpec(tables=tables, load_order=tuple(tables), unique_keys=tuple(unique), required=tuple(required),
                     foreign_keys=tuple(references), max_lengths=tuple((t, "record_source", 100) for t in tables),
                     hubs=tuple(t for t in tables if t.startswith("hub_")))


def _character_vault() -> VaultSpec:
    hubs = ("hub_character", "hub_location", "hub_species")
    links = ("link_character_origin", "link_character_current_location", "link_character_species")
    sats = ("satellite_character_details", "satellite_location_details")
    t = schemas.VAULT
    unique = (
        ("hub_character", ("character_hash_key",)),
        ("hub_character", ("character_business_key",)),
        ("hub_location", ("location_hash_key",)),
        ("hub_location", ("location_business_key",)),
        ("hub_species", ("species_hash_key",)),
        ("hub_species", ("species_business_key",)),
        ("satellite_character_details", ("character_hash_key", "load_timestamp")),
        ("satellite_location_details", ("location_hash_key", "load_timestamp")),
        ("link_character_origin", ("character_origin_hash_key",)),
        ("link_character_current_location", ("character_current_location_hash_key",)),
        ("link_character_species", ("character_species_hash_key",)),
    )
    required = tuple(
        [(h, f.name) for h in hubs + links for f in t[h].fields]
        + [(s, c) for s in sats for c in (t[s].fields[0].name, "load_timestamp", "record_source", "hashdiff")]
    )
    fks = (
        ForeignKey("satellite_character_details", "character_hash_key", "hub_character", "character_hash_key"),
        ForeignKey("link_character_origin", "character_hash_key", "hub_character", "character_hash_key"),
        ForeignKey("link_character_current_location", "character_hash_key", "hub_character", "character_hash_key"),
        ForeignKey("link_character_species", "character_hash_key", "hub_character", "character_hash_key"),
        ForeignKey("satellite_location_details", "location_hash_key", "hub_location", "location_hash_key"),
        ForeignKey("link_character_origin", "location_hash_key", "hub_location", "location_hash_key"),
        ForeignKey("link_character_current_location", "location_hash_key", "hub_location", "location_hash_key"),
        ForeignKey("link_character_species", "species_hash_key", "hub_species", "species_hash_key"),
    )
    # varchar(n) limits of the vault tables; episode is unbounded text.
    lengths = tuple(
        [(name, "record_source", 100) for name in schemas.VAULT_TABLES]
        + [
            ("hub_location", "location_business_key", 255),
            ("hub_species", "species_business_key", 255),
            ("satellite_character_details", "character_name", 255),
            ("satellite_character_details", "status", 100),
            ("satellite_character_details", "gender", 100),
            ("satellite_character_details", "type", 255),
            ("satellite_character_details", "image", 500),
            ("satellite_character_details", "character_url", 500),
            ("satellite_character_details", "created", 100),
            ("satellite_location_details", "location_name", 255),
            ("satellite_location_details", "location_url", 500),
        ]
    )
    return VaultSpec(
        tables=dict(t), load_order=tuple(schemas.VAULT_TABLES), unique_keys=unique,
        required=required, foreign_keys=fks, max_lengths=lengths, hubs=hubs,
    )


CHARACTER_VAULT = _character_vault()
