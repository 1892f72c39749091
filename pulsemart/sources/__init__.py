"""Data sources and sinks: tables, staging folders, exports and the store."""
