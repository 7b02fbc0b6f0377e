"""Quote history: revisions, table maintenance, data quality and listing lifecycles."""
