"""Writers for Parquet tables, delimited text, dated exports and JDBC tables."""
