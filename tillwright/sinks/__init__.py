"""Writers for Parquet, JSON Lines, CSV and the quarantine."""
