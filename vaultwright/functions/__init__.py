"""Column expressions: key normalisation, hashing, predicates, text helpers."""

from vaultwright.functions.keys import (
    blank_to_null, character_hash_key, compact_key, fold_key, hashdiff, hub_hash_key, link_hash_key, normalize_key,
)
