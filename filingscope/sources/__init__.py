"""Readers and writers: landed payloads, filing trees, CSV snapshots and JDBC."""
