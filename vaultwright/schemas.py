"""Explicit schemas for every layer: landed pages, API records, staging, vault."""

from __future__ import annotations

from pyspark.sql import types as T

# A landed API page, one row per fetch.
API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PLACE = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])

# One character record as served by the API. Fields of the wrong JSON type
# decode to NULL while their siblings are kept.
RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("origin", PLACE),
    T.StructField("location", PLACE),
    T.StructField("image", T.StringType()),
    T.StructField("episode", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
    T.StructField("created", T.StringType()),
])

RECORD_FIELDS = [f.name for f in RECORD.fields]

STAGING_COLUMNS = [
    "id", "name", "status", "species", "type", "gender", "image", "episode", "url",
    "created", "origin_name", "origin_url", "location_name", "location_url",
]

STAGING = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS[1:]]
)

_S = T.StringType()
_TS = T.TimestampNTZType()


def _audit() -> list[T.StructField]:
    return [T.StructField("load_timestamp", _TS), T.StructField("record_source", _S)]


VAULT = {
    "hub_character": T.StructType([
        T.StructField("character_hash_key", _S), T.StructField("character_business_key", T.IntegerType()),
        *_audit()]),
    "hub_location": T.StructType([
        T.StructField("location_hash_key", _S), T.StructField("location_business_key", _S), *_audit()]),
    "hub_species": T.StructType([
        T.StructField("species_hash_key", _S), T.StructField("species_business_key", _S), *_audit()]),
    "satellite_character_details": T.StructType([
        T.StructField("character_hash_key", _S), *_audit(), T.StructField("hashdiff", _S),
        *[T.StructField(c, _S) for c in ("character_name", "status", "gender", "type", "image",
                                          "character_url", "created", "episode")]]),
    "satellite_location_details": T.StructType([
        T.StructField("location_hash_key", _S), *_audit(), T.StructField("hashdiff", _S),
        T.StructField("location_name", _S), T.StructField("location_url", _S)]),
    "link_character_origin": T.StructType([
        T.StructField("character_origin_hash_key", _S), T.StructField("character_hash_key", _S),
        T.StructField("location_hash_key", _S), *_audit()]),
    "link_character_current_location": T.StructType([
        T.StructField("character_current_location_hash_key", _S), T.StructField("character_hash_key", _S),
        T.StructField("location_hash_key", _S), *_audit()]),
    "link_character_species": T.StructType([
        T.StructField("character_species_hash_key", _S), T.StructField("character_hash_key", _S),
        T.StructField("species_hash_key", _S), *_audit()]),
}

# Load order: hubs before the satellites and links that reference them.
VAULT_TABLES = [
    "hub_character", "hub_location", "hub_species",
    "satellite_character_details", "satellite_location_details",
    "link_character_origin", "link_character_current_location", "link_character_species",
]

MARTS = [
    "character_distribution", "location_population", "species_survival",
    "character_migration", "top_locations", "data_quality",
]
