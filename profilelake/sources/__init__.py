"""Sources and sinks: ZIP drops, JSON export lines, Parquet, CSV and text."""
