"""Writers for report folders: ordered CSV, Parquet and per-year folders."""
