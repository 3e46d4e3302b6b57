"""Data sources and sinks: the portal, JSON files, Parquet tables and relational stores."""
