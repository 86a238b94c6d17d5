"""Readers for staged files, text lines with lineage and JDBC tables."""
