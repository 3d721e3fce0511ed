"""Raw source schemas and readers, Parquet layers and CSV reports."""
