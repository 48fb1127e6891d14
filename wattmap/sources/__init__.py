"""Readers: declared-schema table loads, ingest jobs, JDBC and shapefile sources."""
