"""Key and value constraints, defaults and cascades for Parquet tables, which do not enforce them natively."""
