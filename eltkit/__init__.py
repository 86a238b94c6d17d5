"""eltkit: ingestion, ELT and analytics jobs written as plain PySpark functions.

Subpackages:

- ``functions``: column expressions (IP parsing, time parsing and parts, JSON paths, text fields).
- ``operators``: DataFrame operators (range and lookup joins, insert-only merge, skew-safe ordered
  windows, row-version history, nested flattening, data-quality reports).
- ``sources`` / ``sinks``: file, text and JDBC readers and writers, with file lineage.
- ``streaming``: incremental file loads, change consumers and message parsing on Structured Streaming.
- ``plans``: the end-to-end jobs built from the above.
"""

__version__ = "0.1.0"
