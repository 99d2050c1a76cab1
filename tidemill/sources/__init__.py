"""Sources and sinks: files, buckets, catalog tables, relational databases and HTTP endpoints."""
