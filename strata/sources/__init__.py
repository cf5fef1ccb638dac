"""Sources: raw extracts (Parquet or CSV) and delivered CSV lines."""
