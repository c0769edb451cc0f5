"""Data sources and sinks: exports, persisted tables, the catalog and scratch storage."""
