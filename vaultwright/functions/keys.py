"""Business-key normalisation and the vault's MD5 hash keys.

All keys are lower-case hex MD5 digests of UTF-8 text, built with ``concat``
so that a NULL part makes the whole key NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SEPARATOR = "|"
#: Stands before the text of a compact key that is no hash.
NO_HASH = "not a hash key: "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim spaces (U+0020 only, not tabs) and turn an empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_key(c, default: str = UNKNOWN) -> Column:
    """Trimmed value, ``default`` when NULL or blank; case is kept."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def fold_key(c, default: str = UNKNOWN) -> Column:
    """Normalised value folded to lower case: the text a hub hash is built from."""
    return F.lower(normalize_key(c, default))


def hub_hash_key(entity: str, key: Column) -> Column:
    """MD5 of ``'<entity>|' + key``; ``key`` must already be folded."""
    return F.md5(F.concat(F.lit(entity + SEPARATOR), key))


def compact_key(key) -> Column:
    """A hash key as the 16 bytes that its text spells, half as much to shuffle and to sort.

    Equal exactly when the texts are: any text that is no hash key is kept whole, with a mark before it.
    """
    key = _col(key)
    return F.when(key.rlike(r"^[0-9a-f]{32}\z"), F.unhex(key)).otherwise(F.concat(F.lit(NO_HASH), key).cast("binary"))


def key_text(compact) -> Column:
    """The key that ``compact_key`` made ``compact`` of."""
    compact, mark = _col(compact), F.lit(NO_HASH).cast("binary")
    text = F.substring(compact, len(NO_HASH) + 1, 2**31 - 1).cast("string")
    return F.when(F.startswith(compact, mark), text).otherwise(F.lower(F.hex(compact)))


def character_hash_key(id_col) -> Column:
    """MD5 of ``'character|' + id`` with the id in decimal; NULL for a NULL id."""
    return hub_hash_key("character", _col(id_col).cast("string"))


def link_hash_key(link: str, id_col, key: Column) -> Column:
    """MD5 of ``'<link>|' + id + '|' + key``: links hash business keys, not hub hashes."""
    return F.md5(F.concat(F.lit(link + SEPARATOR), _col(id_col).cast("string"), F.lit(SEPARATOR), key))


def hashdiff(*cols) -> Column:
    """Change fingerprint: MD5 of the values joined by '|', each NULL as ''.

    The separator is not escaped and the order matters; coalescing first keeps
    a NULL's place (``concat_ws`` alone would drop it with its separator).
    """
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(_col(c), F.lit("")) for c in cols]))
