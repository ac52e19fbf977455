"""Sources and sinks: the landed feed, and the stored Parquet tables."""
