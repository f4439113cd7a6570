"""Data sources and sinks: Parquet, CSV, bulk text, SQL files and JDBC."""
