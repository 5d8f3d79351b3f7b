"""Sources and sinks: the feed, the two file lakes and Parquet tables."""
