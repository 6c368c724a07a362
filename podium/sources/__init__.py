"""Sources and sinks: Parquet layers, landed CSV, topics, JDBC, remote files."""
