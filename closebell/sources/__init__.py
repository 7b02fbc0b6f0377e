"""Data sources and sinks: the store, the landing directory, the feed and JDBC."""
