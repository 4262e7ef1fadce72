"""Sources and sinks: Parquet table folders, JDBC, workbooks and text."""
