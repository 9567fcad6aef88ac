"""Sources and sinks: the system's tables, topics, the Parquet lake and work folders."""
