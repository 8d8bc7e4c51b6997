"""Sources and sinks: Parquet tables, delimited text, JDBC and file listings."""
