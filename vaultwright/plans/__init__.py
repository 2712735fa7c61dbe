"""Jobs that write: staging ingest, mart refresh, vault loads and the end-to-end refresh."""
