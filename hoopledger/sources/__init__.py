"""Data sources and sinks: Parquet folders, the table store, the statistics service and JDBC."""
