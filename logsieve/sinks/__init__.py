"""Where results go: Parquet tables, idempotent batch folders, JDBC."""
