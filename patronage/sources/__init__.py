"""Data sources and sinks: Parquet, workbooks, catalog tables, JDBC and CSV."""
