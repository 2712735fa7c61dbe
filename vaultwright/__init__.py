"""vaultwright: a Spark-native character warehouse.

Landed pages of a paged JSON API are flattened into a staging snapshot; the
snapshot feeds six reporting marts and an incrementally loaded, hash-keyed
Data Vault (hubs, change-tracked satellites and links) guarded by integrity
checks. Everything is expressed as DataFrame operations so that Catalyst
plans it and the work scales with the cluster.
"""

__all__ = ["schemas", "session", "model"]
