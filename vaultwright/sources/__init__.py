"""Sources and sinks: Parquet table stores, landed API pages, the paged-API fetcher, JDBC."""
