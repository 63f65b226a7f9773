"""Writers: topic records, the stored bar and signal tables, the Parquet archive."""
